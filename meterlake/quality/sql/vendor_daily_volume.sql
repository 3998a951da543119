WITH reported AS (
    SELECT vendorid, pickup::DATE AS pickup_date, count(*) AS n
    FROM yellow WHERE vendorid IS NOT NULL AND pickup >= '2023-01-01' AND pickup < '2023-06-01'
    GROUP BY ALL
), calendar AS (
    SELECT vendorid, DATE '2023-01-01' + unnest(range(151))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT vendorid FROM reported)
), days AS (
    SELECT vendorid, pickup_date, coalesce(n, 0) AS trips,
           median(coalesce(n, 0)) OVER (PARTITION BY vendorid, isodow(pickup_date)) AS usual_trips
    FROM calendar LEFT JOIN reported USING (vendorid, pickup_date)
)
SELECT *, abs(trips - usual_trips) > greatest(0.2 * usual_trips, 5 * sqrt(usual_trips + 1))
           AS unusual
FROM days
