WITH schedule AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(file_month)), max(file_month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH
    )) AS due
    FROM green_trips
)
SELECT strftime(due, '%Y') AS ano, strftime(due, '%m') AS mes,
       if(count(file_month) > 0, 'loaded', 'no_input') AS status, count(file_month) AS bronze_rows
FROM schedule LEFT JOIN green_trips ON date_trunc('month', file_month) = due
GROUP BY due
