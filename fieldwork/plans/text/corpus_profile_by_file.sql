-- The six corpus counts per source file.
WITH lines AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '\r\z', '') AS line
    FROM corpus_lines
    WHERE line IS NOT NULL
),
words AS (SELECT file_name, unnest(regexp_extract_all(line, '[A-Za-z]+')) AS w FROM lines),
syms AS (
    SELECT file_name,
           unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS s
    FROM lines
),
letters AS (SELECT file_name, unnest(regexp_extract_all(line, '[A-Za-z]')) AS c FROM lines),
l AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines FROM lines GROUP BY file_name),
w AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_words,
             CAST(count(DISTINCT w) AS BIGINT) AS n_distinct_words FROM words GROUP BY file_name),
s AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_symbols,
             CAST(count(DISTINCT s) AS BIGINT) AS n_distinct_symbols FROM syms GROUP BY file_name),
c AS (SELECT file_name, CAST(count(DISTINCT c) AS BIGINT) AS n_distinct_letters
      FROM letters GROUP BY file_name)
SELECT l.file_name, l.n_lines,
       coalesce(w.n_words, 0) AS n_words,
       coalesce(w.n_distinct_words, 0) AS n_distinct_words,
       coalesce(s.n_symbols, 0) AS n_symbols,
       coalesce(s.n_distinct_symbols, 0) AS n_distinct_symbols,
       coalesce(c.n_distinct_letters, 0) AS n_distinct_letters
FROM l
LEFT JOIN w USING (file_name)
LEFT JOIN s USING (file_name)
LEFT JOIN c USING (file_name)
