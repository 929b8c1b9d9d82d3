-- Lines containing 'The', case-sensitively, in file order.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
)
SELECT line_id, file_name, line_no, line
FROM lines
WHERE contains(line, 'The')
ORDER BY file_name, line_no
