WITH kept AS (
    SELECT 'yellow' AS fleet, file_month, vendorid::VARCHAR AS provider, pickup, dropoff,
           pulocationid, dolocationid, passenger_count, total_amount
    FROM clean
    UNION ALL
    SELECT 'green', file_month, vendorid::VARCHAR, lpep_pickup_datetime, lpep_dropoff_datetime,
           pulocationid, dolocationid, passenger_count, total_amount
    FROM green_trips
    WHERE vendorid IS NOT NULL AND passenger_count > 0 AND NOT isnan(passenger_count)
      AND total_amount >= 0 AND NOT isnan(total_amount)
      AND lpep_dropoff_datetime > lpep_pickup_datetime
    UNION ALL
    SELECT 'fhv', file_month,
           translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base,
           pickup_datetime, dropoff_datetime, pulocationid, dolocationid, NULL, NULL
    FROM fhv_trips
    WHERE base <> '' AND dropoff_datetime > pickup_datetime
)
SELECT fleet, strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes, provider,
       pickup AS pickup_datetime, dropoff AS dropoff_datetime,
       pulocationid, origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
       dolocationid, goal.borough AS dropoff_borough, goal.zone_name AS dropoff_zone,
       passenger_count, total_amount
FROM kept
LEFT JOIN taxi_zones AS origin ON pulocationid = origin.location_id
LEFT JOIN taxi_zones AS goal ON dolocationid = goal.location_id
