WITH paid AS (
    SELECT *,
           CASE payment_type WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
                WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided'
                ELSE 'invalid' END AS payment,
           isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
               AS sound
    FROM clean
)
SELECT ano, mes, payment, count(*) AS total_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY ano, mes) AS trip_share,
       sum(total_amount) AS revenue, count(*) FILTER (sound AND tip_amount > 0) AS tipped_trips,
       sum(tip_amount) FILTER (sound) / sum(fare_amount) FILTER (sound) AS tip_rate
FROM paid
GROUP BY ano, mes, payment
