-- Distinct tokens containing each stored term, ignoring case.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
),
vocab AS (
    SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM lines
)
SELECT t.term_id, v.token
FROM vocab AS v
JOIN search_terms AS t ON contains(lower(v.token), lower(t.needle))
WHERE t.needle IS NOT NULL
