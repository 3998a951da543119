SELECT ano, mes, count(*) AS bronze_rows, count(*) FILTER (is_clean) AS silver_rows,
       count(DISTINCT hour(pickup)) FILTER (is_clean) AS hourly_rows,
       coalesce(sum(passenger_count) FILTER (is_clean), 0) AS sum_passengers,
       coalesce(sum(total_amount) FILTER (is_clean), 0) AS sum_total_amount
FROM current_rows
GROUP BY ano, mes
