SELECT pulocationid, dolocationid, (hour(pickup) // 6 * 6)::INTEGER AS from_hour, count(*) AS trips,
       list(mins ORDER BY mins)[(count(*) + 1) // 2] AS median_minutes,
       list(mins ORDER BY mins)[(count(*) * 9 + 9) // 10] AS p90_minutes
FROM current_clean
WHERE between_places AND mins > 0 AND mins <= 1440
GROUP BY pulocationid, dolocationid, from_hour
