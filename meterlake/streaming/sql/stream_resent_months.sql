SELECT ano, mes, landed_at, count(*) AS file_rows, count(*) FILTER (is_clean) AS total_trips,
       coalesce(sum(total_amount) FILTER (is_clean), 0) AS sum_total_amount
FROM newest_resent
GROUP BY ano, mes, landed_at
