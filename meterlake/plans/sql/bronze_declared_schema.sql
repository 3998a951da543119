SELECT * EXCLUDE (district_fee, file_month, landed_at, layout)
FROM any_yellow
WHERE layout <> 'current'
QUALIFY rank() OVER (PARTITION BY ano, mes ORDER BY layout = 'early' DESC, landed_at DESC) = 1
