WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), hosts AS (
    SELECT source, count(*) AS host_pages FROM documents GROUP BY source
), frequent AS (
    SELECT source, content, true AS dropped
    FROM trimmed JOIN hosts USING (source)
    WHERE content <> ''
    GROUP BY source, content, host_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / host_pages > 0.01
)
SELECT documents.doc_id, documents.source, count(line) AS n_lines, count(dropped) AS n_removed,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')
       END AS text
FROM documents
LEFT JOIN (trimmed LEFT JOIN frequent USING (source, content)) USING (doc_id)
GROUP BY documents.doc_id, documents.source
