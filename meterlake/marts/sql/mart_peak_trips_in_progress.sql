WITH spans AS (SELECT pickup, dropoff FROM clean WHERE dropoff <= pickup + INTERVAL 24 HOUR),
steps AS (
    SELECT pickup AS instant, 1 AS step FROM spans
    UNION ALL SELECT dropoff, -1 FROM spans
    UNION ALL SELECT dropoff::DATE::TIMESTAMP, 0 FROM spans
), levels AS (
    SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM steps GROUP BY instant
)
SELECT instant::DATE AS trip_date, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1
