SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
       ano, mes
FROM clean
WHERE pickup >= '2023-01-01' AND pickup < '2023-06-01' AND total_amount > 0 AND passenger_count <= 6
