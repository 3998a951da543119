SELECT ano, mes, vendorid, count(*) AS received,
       count(*) FILTER (reason = 'missing_value') AS missing_value,
       count(*) FILTER (reason = 'no_passengers') AS no_passengers,
       count(*) FILTER (reason = 'negative_amount') AS negative_amount,
       count(*) FILTER (reason = 'bad_times') AS bad_times,
       count(*) FILTER (is_clean) AS kept, count(reason) * 10 > count(*) AS alert
FROM current_rows
GROUP BY ano, mes, vendorid
