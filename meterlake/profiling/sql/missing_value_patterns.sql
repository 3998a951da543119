WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id,
           COLUMNS(* EXCLUDE (district_fee, file_month, landed_at, layout, ano, mes))::VARCHAR
    FROM any_yellow WHERE layout <> 'resent'
), per_row AS (
    SELECT id, list(name ORDER BY name) FILTER (
        spelt IS NULL OR name <> 'store_and_fwd_flag' AND spelt IN ('nan', '-nan')
    ) AS missing
    FROM numbered UNPIVOT INCLUDE NULLS (spelt FOR name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id
)
SELECT coalesce(array_to_string(missing, ','), 'none') AS missing_columns,
       coalesce(len(missing), 0)::INTEGER AS n_columns, count(*) AS row_count
FROM per_row
GROUP BY missing
