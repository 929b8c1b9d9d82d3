-- One row per ASCII-letter word occurrence with its 1-based position.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
),
t AS (SELECT line_id, regexp_extract_all(line, '[A-Za-z]+') AS ws FROM lines)
SELECT line_id, CAST(unnest(generate_series(1, len(ws))) AS INTEGER) AS pos, unnest(ws) AS word
FROM t
WHERE len(ws) > 0
