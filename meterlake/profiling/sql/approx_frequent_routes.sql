SELECT pulocationid, dolocationid, count(*) AS est_trips
FROM yellow
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
