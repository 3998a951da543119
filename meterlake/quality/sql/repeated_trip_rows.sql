SELECT * EXCLUDE (district_fee, file_month, landed_at, layout, ano, mes),
       count(*) AS copies, min(file_month) AS first_month, max(file_month) AS last_month
FROM any_yellow
WHERE layout <> 'resent'
GROUP BY ALL
HAVING count(*) > 1
