-- Token occurrences per source file.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
)
SELECT file_name, token, CAST(count(*) AS BIGINT) AS n
FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM lines)
GROUP BY file_name, token
