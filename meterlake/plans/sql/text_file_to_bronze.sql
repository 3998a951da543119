WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM yellow_trips_text),
cells AS (
    SELECT id, lower(name) AS name, trim(spelt, ' ') AS spelt
    FROM (
        UNPIVOT numbered ON COLUMNS(* EXCLUDE (id, file_month, store_and_fwd_flag))
        INTO NAME name VALUE spelt
    )
), judged_cells AS (
    SELECT *, CASE
        WHEN name IN ('vendorid', 'pulocationid', 'dolocationid', 'payment_type')
            THEN regexp_full_match(spelt, '[+-]?[0-9]+') AND try_cast(spelt AS BIGINT) IS NOT NULL
        WHEN name LIKE '%datetime'
            THEN length(spelt) = 19 AND NOT starts_with(spelt, '0000') AND coalesce(
                strftime(try_strptime(spelt, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = spelt,
                false)
        ELSE regexp_full_match(spelt, '[+-]?[0-9]+([.][0-9]+)?|[nN][aA][nN]')
    END AS valid
    FROM cells
), per_row AS (
    SELECT id, count(*) FILTER (NOT valid) AS bad_values,
           map_from_entries(list((name, spelt)) FILTER (valid)) AS v
    FROM judged_cells GROUP BY id
)
SELECT v['vendorid']::BIGINT AS vendorid,
       v['tpep_pickup_datetime']::TIMESTAMP AS tpep_pickup_datetime,
       v['tpep_dropoff_datetime']::TIMESTAMP AS tpep_dropoff_datetime,
       v['passenger_count']::DOUBLE AS passenger_count,
       v['trip_distance']::DOUBLE AS trip_distance,
       v['ratecodeid']::DOUBLE AS ratecodeid,
       store_and_fwd_flag AS store_and_fwd_flag,
       v['pulocationid']::BIGINT AS pulocationid,
       v['dolocationid']::BIGINT AS dolocationid,
       v['payment_type']::BIGINT AS payment_type,
       v['fare_amount']::DOUBLE AS fare_amount,
       v['extra']::DOUBLE AS extra,
       v['mta_tax']::DOUBLE AS mta_tax,
       v['tip_amount']::DOUBLE AS tip_amount,
       v['tolls_amount']::DOUBLE AS tolls_amount,
       v['improvement_surcharge']::DOUBLE AS improvement_surcharge,
       v['total_amount']::DOUBLE AS total_amount,
       v['congestion_surcharge']::DOUBLE AS congestion_surcharge,
       v['airport_fee']::DOUBLE AS airport_fee,
       strftime(file_month, '%Y') AS ano, strftime(file_month, '%m') AS mes,
       coalesce(bad_values, 0)::INTEGER AS bad_values
FROM numbered LEFT JOIN per_row USING (id)
