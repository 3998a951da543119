SELECT ano, mes, count(*) AS bronze_rows, count(*) FILTER (is_clean) AS silver_rows,
       nullif(silver_rows, 0) AS total_trips,
       sum(total_amount) FILTER (is_clean) AS sum_total_amount
FROM after_resending
GROUP BY ano, mes
