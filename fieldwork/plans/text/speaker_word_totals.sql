-- Speeches, spoken lines and words of each character; a line belongs to the last heading before it.
WITH trimmed AS (
    SELECT file_name, line_no, line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS t FROM corpus_lines WHERE line IS NOT NULL
),
marked AS (
    SELECT *, regexp_full_match(t, '\p{Lu}+( \p{Lu}+)*\.') AS heading FROM trimmed
),
owned AS (
    SELECT *, last_value(CASE WHEN heading THEN t[:-2] END IGNORE NULLS) OVER (
        PARTITION BY file_name ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING) AS speaker,
        CASE WHEN heading OR t[1] = '[' THEN 0 ELSE len(regexp_extract_all(t, '[A-Za-z]+')) END AS words
    FROM marked
)
SELECT file_name, speaker, count(*) FILTER (WHERE heading) AS n_speeches, count(*) FILTER (WHERE words > 0) AS n_lines,
       CAST(sum(words) AS BIGINT) AS n_words
FROM owned WHERE speaker IS NOT NULL GROUP BY file_name, speaker
