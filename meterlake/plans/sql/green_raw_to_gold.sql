SELECT strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes,
       hour(lpep_pickup_datetime)::INTEGER AS hora,
       count(*) AS total_trips, sum(passenger_count) AS sum_passengers,
       (sum(count(*)) OVER (PARTITION BY ano, mes))::BIGINT AS month_trips,
       sum(sum(total_amount)) OVER (PARTITION BY ano, mes) AS month_amount
FROM green_trips
WHERE vendorid IS NOT NULL AND passenger_count > 0 AND NOT isnan(passenger_count)
  AND total_amount >= 0 AND NOT isnan(total_amount) AND lpep_dropoff_datetime > lpep_pickup_datetime
GROUP BY ano, mes, hora
