-- Lines containing each stored term, case-sensitively.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
)
SELECT t.term_id, t.needle,
       CAST((SELECT count(*) FROM lines WHERE contains(lines.line, t.needle)) AS BIGINT) AS n_lines
FROM search_terms AS t
WHERE t.needle IS NOT NULL
