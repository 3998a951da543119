SELECT ano, mes, hour(pickup)::INTEGER AS hora, count(*) AS total_trips,
       avg(passenger_count) FILTER (isodow(pickup) = 1) AS mon,
       avg(passenger_count) FILTER (isodow(pickup) = 2) AS tue,
       avg(passenger_count) FILTER (isodow(pickup) = 3) AS wed,
       avg(passenger_count) FILTER (isodow(pickup) = 4) AS thu,
       avg(passenger_count) FILTER (isodow(pickup) = 5) AS fri,
       avg(passenger_count) FILTER (isodow(pickup) = 6) AS sat,
       avg(passenger_count) FILTER (isodow(pickup) = 7) AS sun
FROM clean
GROUP BY ano, mes, hora
