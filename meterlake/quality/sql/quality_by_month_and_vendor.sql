SELECT ano, mes, vendorid, verdict.key AS check_name,
       count(*) FILTER (verdict.value) AS n_violations, n_violations / count(*) AS share
FROM (SELECT *, unnest(map_entries(fails)) AS verdict FROM checked)
GROUP BY ano, mes, vendorid, check_name
