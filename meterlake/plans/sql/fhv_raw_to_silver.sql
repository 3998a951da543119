SELECT translate(trim(dispatching_base_num, ' '),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS dispatching_base_num,
       pickup_datetime, dropoff_datetime AS dropoff_datetime,
       pulocationid AS pulocationid, dolocationid AS dolocationid,
       strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes
FROM fhv_trips
WHERE trim(fhv_trips.dispatching_base_num, ' ') <> '' AND dropoff_datetime > pickup_datetime
