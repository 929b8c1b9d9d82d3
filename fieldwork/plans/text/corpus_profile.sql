-- Lines, words, distinct words, symbols, distinct symbols, distinct letters.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
),
words AS (SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS w FROM lines),
syms AS (
    SELECT unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS s
    FROM lines
),
letters AS (SELECT unnest(regexp_extract_all(line, '[A-Za-z]')) AS c FROM lines)
SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM lines) AS n_lines,
    (SELECT CAST(count(*) AS BIGINT) FROM words) AS n_words,
    (SELECT CAST(count(DISTINCT w) AS BIGINT) FROM words) AS n_distinct_words,
    (SELECT CAST(count(*) AS BIGINT) FROM syms) AS n_symbols,
    (SELECT CAST(count(DISTINCT s) AS BIGINT) FROM syms) AS n_distinct_symbols,
    (SELECT CAST(count(DISTINCT c) AS BIGINT) FROM letters) AS n_distinct_letters
