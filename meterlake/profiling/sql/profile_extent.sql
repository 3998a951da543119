SELECT count(*) AS row_count,
       (SELECT count(DISTINCT lower(column_name))::INTEGER
        FROM (FROM (DESCRIBE yellow_trips) UNION ALL FROM (DESCRIBE yellow_trips_early))
        WHERE column_name <> 'file_month') AS column_count,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM yellow
