SELECT ano, mes, pulocationid,
       (row_number() OVER (origin ORDER BY count(*) DESC, dolocationid))::INTEGER AS place,
       dolocationid, count(*) AS trips, count(*) / sum(count(*)) OVER origin AS share
FROM current_clean
WHERE between_places
GROUP BY ano, mes, pulocationid, dolocationid
WINDOW origin AS (PARTITION BY ano, mes, pulocationid)
QUALIFY place <= 3
