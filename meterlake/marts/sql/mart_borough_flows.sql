WITH flows AS (
    SELECT ano, mes, coalesce(origin.borough, 'Unknown') AS from_borough,
           coalesce(destination.borough, 'Unknown') AS to_borough, count(*) AS total_trips,
           sum(passenger_count) AS sum_passengers, avg(total_amount) AS avg_total_amount
    FROM current_clean
    LEFT JOIN taxi_zones AS origin ON origin.location_id = pulocationid
    LEFT JOIN taxi_zones AS destination ON destination.location_id = dolocationid
    GROUP BY ALL
)
SELECT flows.*, flows.total_trips - coalesce(back.total_trips, 0) AS net_trips
FROM flows LEFT JOIN flows AS back
    ON back.ano = flows.ano AND back.mes = flows.mes
    AND back.from_borough = flows.to_borough AND back.to_borough = flows.from_borough
