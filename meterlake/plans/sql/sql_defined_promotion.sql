SELECT ano, mes, vendorid, count(*) AS total_trips, sum(total_amount) AS sum_total_amount,
       avg(total_amount) AS avg_total_amount
FROM clean
GROUP BY ALL
