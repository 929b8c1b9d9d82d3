-- Tokens ranked 20 or better by count, ties kept.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
),
c AS (
    SELECT token, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM lines)
    GROUP BY token
),
r AS (SELECT token, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT token, n, rank FROM r WHERE rank <= 20
