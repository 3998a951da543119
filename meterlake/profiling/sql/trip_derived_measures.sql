SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
       hour(pickup)::INTEGER AS hora, mins AS duracao_minutos, mph AS velocidade_mph, component_sum
FROM yellow
