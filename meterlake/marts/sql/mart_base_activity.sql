WITH trips AS (
    SELECT strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes,
           translate(trim(dispatching_base_num, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base,
           date_diff('second', date_trunc('second', pickup_datetime),
                     date_trunc('second', dropoff_datetime)) / 60 AS mins,
           pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263 AS located,
           count(*) OVER (PARTITION BY last_day(file_month)) AS month_trips
    FROM fhv_trips
    WHERE trim(dispatching_base_num, ' ') <> '' AND dropoff_datetime > pickup_datetime
)
SELECT ano, mes, base AS dispatching_base_num, count(*) AS trips,
       avg(if(located, 1, 0)) AS located_share, avg(mins) FILTER (mins <= 1440) AS avg_minutes,
       count(*) / max(month_trips) AS trip_share
FROM trips
GROUP BY ALL
