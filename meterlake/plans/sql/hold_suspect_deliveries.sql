WITH RECURSIVE files AS (
    SELECT ano, mes, landed_at, count(*) AS n, count(*) FILTER (is_clean) AS n_clean,
           row_number() OVER (PARTITION BY ano, mes ORDER BY landed_at NULLS FIRST) AS turn
    FROM judged WHERE layout <> 'early'
    GROUP BY ano, mes, landed_at
), screened AS (
    SELECT *, 0::BIGINT AS stored_rows, 0::BIGINT AS stored_clean, 'accepted' AS verdict
    FROM files WHERE turn = 1
    UNION ALL
    SELECT *, CASE WHEN n * 5 < held * 4 THEN 'cut_short'
                   WHEN n_clean * 5 < held_clean * 4 THEN 'spoilt' ELSE 'accepted' END
    FROM (
        SELECT f.*, if(s.verdict = 'accepted', s.n, s.stored_rows) AS held,
               if(s.verdict = 'accepted', s.n_clean, s.stored_clean) AS held_clean
        FROM screened s JOIN files f ON f.ano = s.ano AND f.mes = s.mes AND f.turn = s.turn + 1
    )
)
SELECT landed_at, ano, mes, n AS offered_rows, n_clean AS offered_clean, stored_rows, stored_clean,
       verdict
FROM screened WHERE landed_at IS NOT NULL
