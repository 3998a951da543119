SELECT pulocationid, dolocationid, tpep_pickup_datetime, fare_amount,
       quantile_disc(fare_amount, 0.5) OVER route AS median_fare, count(*) OVER route AS route_trips
FROM current_rows
WHERE ratecodeid = 1 AND between_places AND isfinite(fare_amount) AND fare_amount > 0
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trips >= 3 AND (fare_amount > 2 * median_fare OR fare_amount < median_fare / 2)
