SELECT ano, mes, round(avg(total_amount) + 1e-12, 2) AS media_valor_total_recebido
FROM clean
GROUP BY ano, mes
ORDER BY ano, mes
