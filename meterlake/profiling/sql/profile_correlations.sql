WITH plausible AS (
    SELECT map {'fare_amount': fare_amount, 'passenger_count': passenger_count,
                'tip_amount': tip_amount, 'tolls_amount': tolls_amount,
                'total_amount': total_amount, 'trip_distance': trip_distance} AS v
    FROM current_clean WHERE trip_distance > 0 AND trip_distance <= 100
), measures AS (
    SELECT unnest(['fare_amount', 'passenger_count', 'tip_amount', 'tolls_amount', 'total_amount',
                   'trip_distance']) AS name
)
SELECT a.name AS column_a, b.name AS column_b, count(v) AS n,
       if(count(DISTINCT v[a.name]) > 1 AND count(DISTINCT v[b.name]) > 1,
          corr(v[a.name], v[b.name]), NULL) AS correlation
FROM measures AS a
JOIN measures AS b ON a.name < b.name
LEFT JOIN plausible ON isfinite(v[a.name]) AND isfinite(v[b.name])
GROUP BY column_a, column_b
