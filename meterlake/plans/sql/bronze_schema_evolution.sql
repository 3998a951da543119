WITH stored AS (
    SELECT ano, mes, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee, district_fee
    FROM after_resending
), counted AS (
    SELECT ano, mes, count(*) AS month_rows, count(COLUMNS(* EXCLUDE (ano, mes)))
    FROM stored GROUP BY ano, mes
)
SELECT ano, mes, column_name,
       CASE WHEN column_name = 'vendorid' THEN 'int'
            WHEN column_name SIMILAR TO '.*(id|_count|_type)' THEN 'bigint'
            WHEN column_name LIKE '%datetime' THEN 'timestamp'
            WHEN column_name LIKE '%flag' THEN 'string'
            ELSE 'double' END AS data_type,
       month_rows, filled_rows
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (ano, mes, month_rows))
    INTO NAME column_name VALUE filled_rows
)
