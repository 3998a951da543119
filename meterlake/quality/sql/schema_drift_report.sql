WITH described AS (
    SELECT 'yellow_trips' AS source_table, name, column_type, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM yellow_trips) ON COLUMNS(*))
    JOIN (DESCRIBE yellow_trips) ON name = column_name
    UNION ALL
    SELECT 'yellow_trips_early', name, column_type, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM yellow_trips_early) ON COLUMNS(*))
    JOIN (DESCRIBE yellow_trips_early) ON name = column_name
    UNION ALL
    SELECT 'yellow_trips_resent', name, column_type, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM yellow_trips_resent) ON COLUMNS(*))
    JOIN (DESCRIBE yellow_trips_resent) ON name = column_name
    UNION ALL
    SELECT 'yellow_trips_text', name, column_type, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM yellow_trips_text) ON COLUMNS(*))
    JOIN (DESCRIBE yellow_trips_text) ON name = column_name
    UNION ALL
    SELECT 'green_trips', name, column_type, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM green_trips) ON COLUMNS(*))
    JOIN (DESCRIBE green_trips) ON name = column_name
    UNION ALL
    SELECT 'fhv_trips', name, column_type, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fhv_trips) ON COLUMNS(*))
    JOIN (DESCRIBE fhv_trips) ON name = column_name
), delivered AS (
    SELECT source_table, lower(name) AS column_name, name AS found_name, value AS filled,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(column_type) END AS found_type
    FROM described WHERE name NOT IN ('file_month', 'landed_at')
), declared AS (
    SELECT DISTINCT source_table, column_name, data_type AS declared_type
    FROM declared_columns JOIN described ON dataset_name = split_part(source_table, '_', 1)
)
SELECT source_table, column_name, found_name, found_type, declared_type,
       CASE WHEN found_name IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'undeclared'
            WHEN found_type <> declared_type THEN 'type_differs'
            WHEN found_name <> column_name THEN 'case_differs' ELSE 'same' END AS status,
       coalesce(filled, 0) AS filled_rows
FROM delivered FULL JOIN declared USING (source_table, column_name)
