WITH daily AS (
    SELECT calendar.range::DATE AS pickup_date, count(pickup) AS trips,
           coalesce(sum(total_amount), 0) AS revenue
    FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY) AS calendar
    LEFT JOIN clean ON pickup::DATE = calendar.range::DATE
    GROUP BY ALL
)
SELECT *,
       (SELECT avg(revenue) FROM daily
        WHERE pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date) AS avg_7_days,
       (SELECT sum(revenue) FROM daily
        WHERE pickup_date BETWEEN date_trunc('month', d.pickup_date) AND d.pickup_date)
           AS month_to_date,
       revenue / (SELECT nullif(revenue, 0) FROM daily WHERE pickup_date = d.pickup_date - 7)
           AS week_ratio
FROM daily AS d
