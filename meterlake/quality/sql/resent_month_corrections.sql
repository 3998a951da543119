WITH records AS (
    SELECT ano, mes, (vendorid, pickup, dropoff, pulocationid, dolocationid) AS journey,
           [airport_fee, congestion_surcharge, extra, fare_amount, improvement_surcharge, mta_tax,
            passenger_count, payment_type, ratecodeid, tip_amount, tolls_amount, total_amount,
            trip_distance] AS cells,
           total_amount, sum(if(layout = 'resent', 1, -1)) AS gain
    FROM (FROM newest_resent UNION ALL FROM current_rows SEMI JOIN newest_resent USING (ano, mes))
    GROUP BY ALL
    HAVING gain <> 0
), journeys AS (
    SELECT ano, mes, journey, bool_or(gain < 0) AS lost, bool_or(gain > 0) AS gained,
           list(cells) AS versions,
           coalesce(sum(gain * total_amount) FILTER (isfinite(total_amount)), 0) AS amount
    FROM records
    GROUP BY ALL
)
SELECT ano, mes, if(lost, if(gained, 'corrected', 'dropped'), 'added') AS change,
       if(lost AND gained, array_to_string([
           name FOR name, i IN [
               'airport_fee', 'congestion_surcharge', 'extra', 'fare_amount',
               'improvement_surcharge', 'mta_tax', 'passenger_count', 'payment_type', 'ratecodeid',
               'tip_amount', 'tolls_amount', 'total_amount', 'trip_distance'
           ] IF list_bool_or([v[i] IS DISTINCT FROM versions[1][i] FOR v IN versions])
       ], ','), NULL) AS changed_columns,
       count(*) AS journeys, round(sum(amount), 4) AS amount_change
FROM journeys
GROUP BY ALL
