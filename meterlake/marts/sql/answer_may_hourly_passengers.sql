SELECT hour(pickup)::INTEGER AS hora_do_dia,
       round(avg(passenger_count) + 1e-12, 2) AS media_passageiros
FROM current_clean
WHERE ano = '2023' AND mes = '05'
GROUP BY hora_do_dia
ORDER BY hora_do_dia
