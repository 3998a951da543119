SELECT ano, mes, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, ratecodeid, pulocationid, dolocationid, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee,
       count(*) FILTER (layout = 'current') AS copies_before,
       count(*) FILTER (layout = 'resent') AS copies_after
FROM (FROM newest_resent UNION ALL FROM current_rows SEMI JOIN newest_resent USING (ano, mes))
GROUP BY ALL
HAVING copies_before <> copies_after
