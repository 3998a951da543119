SELECT * EXCLUDE (district_fee, file_month, landed_at, layout)
FROM any_yellow
WHERE layout <> 'resent'
QUALIFY rank() OVER (PARTITION BY ano, mes ORDER BY layout = 'current' DESC) = 1
