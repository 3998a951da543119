WITH bronze AS (
    SELECT ano, mes, count(*) AS bronze_rows, count(*) FILTER (is_clean) AS expected_trips,
           coalesce(sum(total_amount) FILTER (is_clean), 0) AS expected_amount
    FROM after_resending GROUP BY ano, mes
), above AS (
    SELECT ano, mes, count(*) AS trips, sum(total_amount) AS amount
    FROM current_clean GROUP BY ano, mes
)
SELECT bronze.*, coalesce(trips, 0) AS silver_rows, silver_rows AS gold_trips,
       coalesce(amount, 0) AS gold_amount,
       expected_trips <> gold_trips
           OR (expected_amount <> gold_amount AND abs(expected_amount / gold_amount - 1) > 1e-9)
           AS stale
FROM bronze LEFT JOIN above USING (ano, mes)
