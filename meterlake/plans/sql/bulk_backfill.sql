WITH current_files AS (
    FROM after_resending
    UNION ALL BY NAME FROM yellow ANTI JOIN after_resending USING (ano, mes)
)
SELECT ano, mes, hour(pickup)::INTEGER AS hora, count(*) AS total_trips,
       sum(passenger_count) AS sum_passengers,
       round(avg(passenger_count) + 1e-12, 2) AS avg_passenger_count
FROM current_files
WHERE is_clean
GROUP BY ALL
