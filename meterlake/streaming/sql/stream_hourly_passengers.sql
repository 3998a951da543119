SELECT date_trunc('hour', pickup) AS hour_start, count(*) AS total_trips,
       sum(passenger_count) AS sum_passengers,
       round(avg(passenger_count) + 1e-12, 2) AS avg_passenger_count
FROM current_clean
GROUP BY hour_start
