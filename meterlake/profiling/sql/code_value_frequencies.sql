SELECT column_name, code_value, count(*) AS trips,
       count(*) / (SELECT count(*) FROM yellow_trips) AS share, min(file_month) AS first_month
FROM (
    SELECT file_month,
           unnest(['vendorid', 'passenger_count', 'ratecodeid', 'store_and_fwd_flag',
                   'pulocationid', 'dolocationid', 'payment_type']) AS column_name,
           unnest([vendorid::VARCHAR, passenger_count::VARCHAR, ratecodeid::VARCHAR,
                   store_and_fwd_flag, pulocationid::VARCHAR, dolocationid::VARCHAR,
                   payment_type::VARCHAR]) AS code_value
    FROM yellow_trips
)
GROUP BY column_name, code_value
