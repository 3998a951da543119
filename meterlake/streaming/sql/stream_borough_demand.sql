SELECT time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(back) AS window_start,
       coalesce(borough, 'Unknown') AS borough, count(*) AS trips,
       sum(passenger_count) AS sum_passengers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM current_clean)
LEFT JOIN taxi_zones ON location_id = pulocationid
GROUP BY ALL
