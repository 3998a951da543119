WITH cells AS (
    SELECT lower(name) AS column_name, trim(spelt, ' ') AS spelt
    FROM yellow_trips_text
    UNPIVOT INCLUDE NULLS (spelt FOR name IN (COLUMNS(* EXCLUDE (file_month))))
), counts AS (
    SELECT column_name, count(*) FILTER (spelt <> '') AS filled,
           count(try_cast(spelt AS BIGINT)) FILTER (regexp_full_match(spelt, '[+-]?[0-9]+'))
               AS whole,
           count(*) FILTER (regexp_full_match(spelt, '[+-]?[0-9]+([.][0-9]+)?|[nN][aA][nN]'))
               AS numbers,
           count(*) FILTER (length(spelt) = 19 AND NOT starts_with(spelt, '0000') AND
               strftime(try_strptime(spelt, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = spelt)
               AS times
    FROM cells
    GROUP BY ALL
)
SELECT column_name,
       CASE WHEN filled = 0 OR greatest(whole, numbers, times) < 0.95 * filled THEN 'string'
            WHEN whole = greatest(whole, numbers, times) THEN 'bigint'
            WHEN numbers >= times THEN 'double' ELSE 'timestamp' END AS suggested_type,
       filled AS filled_values,
       filled - CASE suggested_type WHEN 'bigint' THEN whole WHEN 'double' THEN numbers
                                    WHEN 'timestamp' THEN times ELSE filled END AS unreadable_values
FROM counts
