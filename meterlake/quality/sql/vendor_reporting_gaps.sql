SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM (
    SELECT vendorid, lag(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_start,
           pickup AS gap_end
    FROM yellow
    WHERE vendorid IS NOT NULL AND pickup >= '2023-01-01' AND pickup < '2023-06-01'
)
WHERE gap_minutes > 60
