SELECT ano, mes, date_diff('month', pickup::DATE, file_month)::INTEGER AS months_late,
       count(*) AS trips, sum(total_amount) AS sum_total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY ano, mes) AS share
FROM clean
GROUP BY ano, mes, months_late
