WITH listed AS (
    SELECT coalesce(list(COLUMNS(* EXCLUDE (
        tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
        district_fee, file_month, landed_at, layout, ano, mes
    ))::DOUBLE), [])
    FROM any_yellow WHERE layout <> 'resent'
), sorted AS (
    SELECT column_name, list_sort([x FOR x IN xs IF x IS NOT NULL]) AS v, len(v) AS n,
           list_avg(v) AS mean
    FROM (UNPIVOT listed ON COLUMNS(*) INTO NAME column_name VALUE xs)
)
SELECT column_name, n, mean,
       sqrt(list_sum([(x - mean) * (x - mean) FOR x IN v]) / nullif(n - 1, 0)) AS stddev,
       v[1] AS min_value, v[(n + 3) // 4] AS p25, v[(n + 1) // 2] AS p50,
       v[(3 * n + 3) // 4] AS p75, v[n] AS max_value
FROM sorted
UNION ALL BY NAME
SELECT 'store_and_fwd_flag' AS column_name, count(store_and_fwd_flag) AS n,
       min(store_and_fwd_flag) AS min_text, max(store_and_fwd_flag) AS max_text
FROM yellow
