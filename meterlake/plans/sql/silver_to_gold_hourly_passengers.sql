SELECT ano, mes, hour(pickup)::INTEGER AS hora, count(*) AS total_trips,
       sum(passenger_count) AS sum_passengers,
       round(avg(passenger_count) + 1e-12, 2) AS avg_passenger_count
FROM clean
GROUP BY ALL
