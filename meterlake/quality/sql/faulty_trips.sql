SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, ano, mes,
       array_to_string(list_sort([c.key FOR c IN map_entries(fails) IF c.value]), ',')
           AS failed_checks
FROM checked
WHERE list_contains(map_values(fails), true)
