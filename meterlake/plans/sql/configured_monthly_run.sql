WITH may AS (
    SELECT 'yellow' AS dataset_name, 'yellow_taxi' AS fitting_rule, is_clean, hour(pickup) AS hora
    FROM current_rows WHERE ano = '2023' AND mes = '05'
    UNION ALL
    SELECT 'green', 'green',
           vendorid IS NOT NULL AND passenger_count > 0 AND NOT isnan(passenger_count)
               AND total_amount >= 0 AND NOT isnan(total_amount)
               AND lpep_dropoff_datetime > lpep_pickup_datetime,
           hour(lpep_pickup_datetime)
    FROM green_trips WHERE strftime(file_month, '%Y-%m') = '2023-05'
    UNION ALL
    SELECT 'fhv', NULL, false, NULL FROM fhv_trips WHERE strftime(file_month, '%Y-%m') = '2023-05'
), datasets AS (
    SELECT dataset_name, marts, coalesce(silver_rule, dataset_name) AS rule_name,
           rule_name IN ('yellow_taxi', 'green') AS known_rule
    FROM dataset_config
), sizes AS (
    SELECT dataset_name, count(*) AS bronze,
           count(*) FILTER (is_clean AND rule_name = fitting_rule) AS silver,
           count(DISTINCT hora) FILTER (is_clean AND rule_name = fitting_rule) AS hourly
    FROM may JOIN datasets USING (dataset_name) GROUP BY dataset_name
), tasks AS (
    SELECT DISTINCT dataset_name, known_rule,
           unnest(list_concat(['bronze', 'silver'], ['gold_' || m.mart_name FOR m IN marts])) AS task
    FROM datasets
)
SELECT dataset_name, task,
       CASE WHEN task <> 'bronze' AND NOT known_rule THEN if(task = 'silver', 'failed', 'blocked')
            WHEN task NOT IN ('bronze', 'silver', 'gold_monthly_revenue', 'gold_hourly_passengers')
                THEN 'failed'
            WHEN bronze IS NULL THEN 'no_input'
            ELSE 'written' END AS status,
       CASE WHEN status <> 'written' THEN NULL
            WHEN task = 'bronze' THEN bronze
            WHEN task = 'silver' THEN silver
            WHEN task = 'gold_monthly_revenue' THEN least(silver, 1)
            ELSE hourly END AS row_count
FROM tasks LEFT JOIN sizes USING (dataset_name)
WHERE task IS NOT NULL
