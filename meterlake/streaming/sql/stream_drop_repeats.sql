SELECT DISTINCT * EXCLUDE (district_fee, file_month, landed_at, layout, ano, mes)
FROM any_yellow
WHERE layout = 'current'
