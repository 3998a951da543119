SELECT pickup::DATE AS pickup_date, count(*) AS total_trips, sum(total_amount) AS sum_total_amount,
       count(DISTINCT ano || mes)::INTEGER AS source_months
FROM after_resending
WHERE is_clean
GROUP BY pickup_date
