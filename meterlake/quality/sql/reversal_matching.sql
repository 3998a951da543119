WITH numbered AS (
    SELECT vendorid, pickup, dropoff, pulocationid, dolocationid, total_amount,
           abs(total_amount) AS amount,
           row_number() OVER (
               PARTITION BY vendorid, pickup, dropoff, pulocationid, dolocationid, total_amount
           ) AS copy_no
    FROM yellow
    WHERE vendorid IS NOT NULL AND pickup IS NOT NULL AND isfinite(total_amount) AND amount > 0
), refunds AS (
    SELECT * EXCLUDE (total_amount), true AS refunded FROM numbered WHERE total_amount < 0
)
SELECT date_trunc('month', pickup)::DATE AS pickup_month, vendorid,
       count(*) FILTER (total_amount > 0) AS charges, count(*) FILTER (total_amount < 0) AS reversals,
       count(refunded) FILTER (total_amount > 0) AS "matched",
       sum(if(total_amount > 0, amount, 0)) AS charged_amount,
       sum(if(total_amount > 0 AND refunded, amount, 0)) AS refunded_amount,
       sum(if(total_amount > 0 AND refunded IS NULL, amount, 0)) AS net_amount
FROM numbered
LEFT JOIN refunds USING (vendorid, pickup, dropoff, pulocationid, dolocationid, amount, copy_no)
GROUP BY pickup_month, vendorid
