SELECT ano, mes, count(*) AS total_trips, sum(total_amount) AS sum_total_amount,
       round(avg(total_amount) + 1e-12, 2) AS avg_total_amount
FROM current_clean
GROUP BY ano, mes
