WITH measured AS (
    SELECT ano, mes, ano::INTEGER * 12 + mes::INTEGER AS month_no,
           unnest(['total_amount', 'fare_amount', 'tip_amount', 'trip_distance']) AS column_name,
           unnest([total_amount, fare_amount, tip_amount, trip_distance]) AS x
    FROM clean
), shares AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY month_no, column_name) AS n,
           cume_dist() OVER (PARTITION BY month_no, column_name ORDER BY x) AS share
    FROM measured WHERE isfinite(x)
), months AS (SELECT DISTINCT ano, mes, month_no, column_name, n FROM shares),
points AS (SELECT DISTINCT unnest([month_no, month_no + 1]) AS month_no, column_name, x FROM shares),
distances AS (
    SELECT p.month_no, p.column_name,
           max(abs(coalesce(now.share, 0) - coalesce(earlier.share, 0))) AS distance
    FROM points AS p
    ASOF LEFT JOIN shares AS now
        ON now.month_no = p.month_no AND now.column_name = p.column_name AND p.x >= now.x
    ASOF LEFT JOIN shares AS earlier
        ON earlier.month_no = p.month_no - 1 AND earlier.column_name = p.column_name
        AND p.x >= earlier.x
    GROUP BY ALL
)
SELECT now.ano, now.mes, now.column_name, now.n, earlier.n AS n_before, distance
FROM months AS now
JOIN distances USING (month_no, column_name)
JOIN months AS earlier
    ON earlier.month_no = now.month_no - 1 AND earlier.column_name = now.column_name
