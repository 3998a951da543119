WITH trips AS (
    SELECT vendorid, pickup, dropoff, pulocationid, dolocationid, total_amount,
           min(file_month) AS first_month, count(*) AS copies
    FROM clean WHERE isfinite(total_amount)
    GROUP BY ALL
), marked AS (
    SELECT *, EXISTS (
        FROM yellow r
        WHERE r.vendorid = t.vendorid AND r.pickup = t.pickup AND r.dropoff = t.dropoff
          AND r.pulocationid = t.pulocationid AND r.dolocationid = t.dolocationid
          AND r.total_amount = -t.total_amount AND r.total_amount < 0
    ) AS refunded
    FROM trips t
)
SELECT strftime(first_month, '%Y') AS ano, strftime(first_month, '%m') AS mes,
       sum(copies)::BIGINT AS clean_rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (refunded) AS refunded_trips,
       count(*) FILTER (NOT refunded) AS settled_trips,
       coalesce(sum(total_amount) FILTER (NOT refunded), 0) AS settled_amount,
       avg(total_amount) FILTER (NOT refunded) AS avg_settled_amount
FROM marked
GROUP BY ALL
