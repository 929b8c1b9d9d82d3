-- Occurrences of each code point; an empty line is one empty symbol.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
)
SELECT symbol, CAST(count(*) AS BIGINT) AS n
FROM (
    SELECT unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
    FROM lines
)
GROUP BY symbol
