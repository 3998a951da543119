WITH money AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           total_amount AS amount
    FROM current_rows
)
FROM money WHERE COLUMNS(*) IS NOT NULL AND amount > 0 AND isfinite(amount)
INTERSECT
SELECT * REPLACE (-amount AS amount) FROM money
