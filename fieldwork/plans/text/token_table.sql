-- One row per token occurrence with its 1-based position in the line.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
),
t AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM lines)
SELECT line_id, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS pos, unnest(toks) AS token
FROM t
WHERE len(toks) > 0
