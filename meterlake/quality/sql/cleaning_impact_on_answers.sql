WITH offered AS (
    SELECT *, unnest(['none', 'standard', 'strict']) AS cleaning,
           unnest([true, is_clean, is_clean AND total_amount > 0 AND passenger_count <= 6
                                   AND pickup >= '2023-01-01' AND pickup < '2023-06-01']) AS taken
    FROM yellow
)
SELECT ano, mes, cleaning, count(*) FILTER (taken) AS trips,
       avg(total_amount) FILTER (taken AND NOT isnan(total_amount)) AS avg_total_amount,
       avg(passenger_count) FILTER (taken AND NOT isnan(passenger_count)) AS avg_passenger_count
FROM offered
GROUP BY ano, mes, cleaning
