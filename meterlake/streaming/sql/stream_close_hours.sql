-- The replay has two batches: the earlier months, and then the newest. Each moves the clock up to
-- the last hour from which on there are ten or more of the open trips, and over one percent of them.
WITH arrived AS (
    SELECT *, date_trunc('hour', pickup) AS hour_start, hour_start + INTERVAL 72 HOUR AS due,
           pickup::DATE > last_day(file_month) AS ahead,
           ano || mes = (SELECT max(ano || mes) FROM current_rows) AS in_second_batch
    FROM current_clean
), first_batch AS (
    SELECT max(hour_start) AS first_clock
    FROM (
        FROM arrived WHERE NOT ahead AND NOT in_second_batch
        QUALIFY count(*) OVER (ORDER BY hour_start DESC) > greatest(9, count(*) OVER () // 100)
    )
), second_batch AS (
    SELECT max(hour_start) AS second_clock
    FROM (
        FROM arrived, first_batch WHERE NOT ahead AND coalesce(due >= first_clock, true)
        QUALIFY count(*) OVER (ORDER BY hour_start DESC) > greatest(9, count(*) OVER () // 100)
    )
)
SELECT hour_start,
       CASE WHEN ahead THEN 'ahead'
            WHEN in_second_batch AND due < first_clock THEN 'late'
            WHEN due < greatest(first_clock, second_clock) THEN 'closed'
            ELSE 'open' END AS status,
       count(*) AS total_trips, sum(passenger_count) AS sum_passengers,
       sum(total_amount) AS sum_total_amount
FROM arrived, first_batch, second_batch
GROUP BY hour_start, status
