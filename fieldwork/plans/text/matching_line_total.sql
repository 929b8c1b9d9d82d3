-- Number of lines containing 'The', case-sensitively.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n_matches FROM lines WHERE contains(line, 'The')
