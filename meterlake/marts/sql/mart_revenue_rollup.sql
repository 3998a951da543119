SELECT period, vendorid, count(*) AS total_trips, sum(total_amount) AS sum_total_amount,
       avg(total_amount) AS avg_total_amount
FROM (
    SELECT *, unnest([ano || '-' || mes, ano || '-Q' || quarter(file_month), ano, 'all']) AS period
    FROM clean
)
GROUP BY period, ROLLUP (vendorid)
