SELECT * EXCLUDE (district_fee, file_month, landed_at, layout)
FROM any_yellow
WHERE layout = 'current'
