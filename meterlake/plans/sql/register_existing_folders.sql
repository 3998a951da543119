SELECT strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes, count(*) AS row_count,
       min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup
FROM green_trips
GROUP BY ALL
