WITH waits AS (
    SELECT ended.dolocationid, hour(ended.dropoff)::INTEGER AS dropoff_hour,
           date_diff('microsecond', ended.dropoff, started.pickup) / 60e6 AS minutes
    FROM clean AS ended
    ASOF LEFT JOIN clean AS started
        ON ended.dolocationid = started.pulocationid AND ended.dropoff <= started.pickup
    WHERE ended.dolocationid BETWEEN 1 AND 263
)
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs, count(minutes) AS followed,
       quantile_disc(minutes, 0.5) AS median_wait_minutes,
       quantile_disc(minutes, 0.9) AS p90_wait_minutes
FROM waits
GROUP BY ALL
