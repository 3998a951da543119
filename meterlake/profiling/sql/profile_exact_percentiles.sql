WITH listed AS (
    SELECT coalesce(list(COLUMNS(
        '^(passenger_count|trip_distance|extra|mta_tax|airport_fee|.*_amount|.*_surcharge)$'
    )), [])
    FROM yellow
), sorted AS (
    SELECT column_name, list_sort([x FOR x IN xs IF NOT isnan(x)]) AS v, len(v) AS n
    FROM (UNPIVOT listed ON COLUMNS(*) INTO NAME column_name VALUE xs)
)
SELECT column_name, n, v[(n + 99) // 100] AS p1, v[(n + 3) // 4] AS p25, v[(n + 1) // 2] AS p50,
       v[(3 * n + 3) // 4] AS p75, v[(99 * n + 99) // 100] AS p99
FROM sorted
