WITH listed AS (
    SELECT vendorid, [total_amount, congestion_surcharge, airport_fee, fare_amount, extra, mta_tax,
                      tip_amount, tolls_amount, improvement_surcharge] AS amounts
    FROM yellow WHERE total_amount IS NOT NULL
), gaps AS (
    SELECT vendorid, list_count(amounts) < 9 AS incomplete,
           [coalesce(try_cast(a::VARCHAR AS DECIMAL(18, 2)) * 100, 0)::BIGINT FOR a IN amounts] AS c,
           c[1] - list_sum(c[2:]) AS gap
    FROM listed WHERE list_max([abs(a) FOR a IN amounts]) <= 1e9
)
SELECT vendorid,
       CASE WHEN gap = 0 THEN 'exact' WHEN abs(gap) <= 200 THEN 'within_margin'
            WHEN gap + c[2] + c[3] = 0 THEN 'surcharges_twice' WHEN incomplete THEN 'null_component'
            ELSE 'unexplained' END AS cause,
       count(*) AS trips, sum(gap)::BIGINT AS gap_cents
FROM gaps
GROUP BY vendorid, cause
