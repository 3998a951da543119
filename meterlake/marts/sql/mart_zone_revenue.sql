SELECT ano, mes, pulocationid, borough, zone_name, count(*) AS total_trips,
       sum(total_amount) AS revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY ano, mes), 0) AS revenue_share,
       (rank() OVER (PARTITION BY ano, mes ORDER BY count(*) DESC))::INTEGER AS trip_rank
FROM current_clean LEFT JOIN taxi_zones ON location_id = pulocationid
GROUP BY ano, mes, pulocationid, borough, zone_name
