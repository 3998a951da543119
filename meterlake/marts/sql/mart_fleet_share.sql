WITH pickups AS (
    SELECT 'yellow' AS fleet, file_month, pulocationid FROM yellow WHERE dropoff > pickup
    UNION ALL
    SELECT 'green', file_month, pulocationid FROM green_trips
    WHERE lpep_dropoff_datetime > lpep_pickup_datetime
    UNION ALL
    SELECT 'fhv', file_month, pulocationid FROM fhv_trips WHERE dropoff_datetime > pickup_datetime
), counted AS (
    SELECT strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes,
           coalesce(borough, 'Unknown') AS borough, fleet, count(*) AS trips
    FROM pickups LEFT JOIN taxi_zones ON location_id = pulocationid
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY ano, mes, borough) AS share FROM counted
