-- Every word against every word a hundred times as frequent, by edit distance.
WITH words AS (
    SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word FROM corpus_lines
),
counts AS (
    SELECT lower(word) AS word, count(*) AS n FROM words GROUP BY 1
),
pairs AS (
    SELECT a.word, a.n, b.word AS correction, b.n AS n_correction
    FROM counts a JOIN counts b ON b.n >= 100 * a.n AND abs(length(a.word) - length(b.word)) <= 1
    WHERE levenshtein(a.word, b.word) = 1
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY word ORDER BY n_correction DESC, correction) = 1
