-- Per file: lines, empty, blank and very long lines, longest and mean length.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
)
SELECT file_name,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE regexp_full_match(line, '[\x00-\x20]*')) AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE length(line) > 1000) AS BIGINT) AS n_long,
       CAST(max(length(line)) AS INTEGER) AS max_length,
       CAST(sum(length(line)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_length
FROM lines
GROUP BY file_name
