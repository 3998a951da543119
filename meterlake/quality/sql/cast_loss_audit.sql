WITH audited AS (
    SELECT ano, mes, unnest(['vendorid', 'passenger_count', 'ratecodeid']) AS column_name,
           unnest([vendorid::DOUBLE, passenger_count, ratecodeid]) AS v,
           unnest([pow(2, 31), pow(2, 63), pow(2, 63)]) AS bound
    FROM yellow WHERE layout = 'early'
)
SELECT ano, mes, column_name, count(*) - count(v) AS null_values,
       count(*) FILTER (v < -bound OR v >= bound) AS failing_values,
       count(*) FILTER (v >= -bound AND v < bound AND v <> trunc(v)) AS truncated_values,
       count(*) FILTER (v >= -bound AND v < bound AND v = trunc(v)) AS exact_values
FROM audited
GROUP BY ano, mes, column_name
