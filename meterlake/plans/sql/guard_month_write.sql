WITH files AS (
    SELECT ano, mes, count(*) AS whole,
           count(*) FILTER (strftime(pickup, '%Y%m') = ano || mes) AS own
    FROM current_rows GROUP BY ano, mes
)
SELECT ano, mes, 'own_rows' AS offer, own AS offered_rows, 0::BIGINT AS foreign_rows,
       true AS accepted, own AS stored_rows
FROM files
UNION ALL
SELECT ano, mes, 'whole_file', whole, whole - own, whole = own, own FROM files
