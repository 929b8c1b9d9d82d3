-- ASCII letter counts with their rank by decreasing count.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
)
SELECT letter, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM (
    SELECT letter, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z]')) AS letter FROM lines)
    GROUP BY letter
)
