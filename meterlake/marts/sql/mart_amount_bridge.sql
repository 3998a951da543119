WITH priced AS (
    SELECT date_trunc('month', file_month) AS month, total_amount,
           CASE ratecodeid WHEN 1 THEN 'standard' WHEN 2 THEN 'first_airport'
               WHEN 3 THEN 'second_airport' WHEN 4 THEN 'out_of_town' WHEN 5 THEN 'negotiated'
               WHEN 6 THEN 'group' ELSE 'invalid' END AS rate
    FROM clean WHERE isfinite(total_amount)
), months AS (
    SELECT month, count(*) AS n, avg(total_amount) AS mean FROM priced GROUP BY month
), rates AS (
    SELECT month, rate, count(*) / any_value(n) AS share, avg(total_amount) AS mean
    FROM priced JOIN months USING (month) GROUP BY month, rate
), paired AS (
    SELECT month, rate, coalesce(own.share, 0) AS trip_share,
           coalesce(earlier.share, 0) AS share_before, own.mean AS avg_amount,
           earlier.mean AS avg_before
    FROM rates AS own
    FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM rates) AS earlier
        USING (month, rate)
)
SELECT strftime(paired.month, '%Y') AS ano, strftime(paired.month, '%m') AS mes,
       paired.* EXCLUDE (month),
       (trip_share - share_before) * (coalesce(avg_before, avg_amount) - months.mean) AS mix_effect,
       coalesce(trip_share * (avg_amount - avg_before), 0) AS price_effect
FROM paired JOIN months ON months.month + INTERVAL 1 MONTH = paired.month
WHERE paired.month IN (SELECT month FROM months)
