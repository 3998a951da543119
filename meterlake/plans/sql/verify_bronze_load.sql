WITH early AS (
    FROM yellow WHERE layout = 'early'
), months AS (
    SELECT ano, mes, count(*) AS n, map {
        'vendorid': bool_and(vendorid IS NOT DISTINCT FROM TRY_CAST(vendorid AS INTEGER)),
        'passenger_count':
            bool_and(passenger_count IS NOT DISTINCT FROM TRY_CAST(passenger_count AS BIGINT)),
        'ratecodeid': bool_and(ratecodeid IS NOT DISTINCT FROM TRY_CAST(ratecodeid AS BIGINT))
    } AS survives
    FROM early GROUP BY ano, mes
    UNION ALL
    SELECT ano, mes, count(*), NULL FROM current_rows ANTI JOIN early USING (ano, mes)
    GROUP BY ano, mes
)
SELECT ano, mes, lower(column_name) AS column_name, n AS source_rows, n AS stored_rows,
       coalesce(survives[lower(column_name)], true) AS intact
FROM months, (DESCRIBE yellow_trips)
WHERE column_name <> 'file_month'
