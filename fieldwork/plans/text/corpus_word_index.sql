-- Files and lines that hold each word, with a weight that is 0 for words of every file.
WITH found AS (
    SELECT unnest(regexp_extract_all(line, '[A-Za-z]+')) AS word, file_name, line_no
    FROM corpus_lines WHERE line IS NOT NULL
),
entries AS (
    SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM found GROUP BY word, file_name
)
SELECT word, file_name, n, line_nos,
       n * ln((SELECT count(DISTINCT file_name) FROM found) / count(*) OVER (PARTITION BY word)) AS weight
FROM entries
