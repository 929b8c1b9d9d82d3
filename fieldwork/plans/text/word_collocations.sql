-- Log-likelihood ratio of neighbouring words with only spaces between them.
WITH stretches AS (
    SELECT unnest(string_split_regex(line, '[^A-Za-z ]+')) AS stretch FROM corpus_lines
),
listed AS (
    SELECT list_filter(string_split(stretch, ' '), lambda w: w <> '') AS w FROM stretches
),
pairs AS (
    SELECT unnest(w[:-2]) AS a, unnest(w[2:]) AS b FROM listed WHERE len(w) > 1
),
counts AS (
    SELECT a, b, count(*) AS n FROM pairs GROUP BY a, b
),
totals AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY a) AS DOUBLE) AS n_a, CAST(sum(n) OVER (PARTITION BY b) AS DOUBLE) AS n_b,
           CAST(sum(n) OVER () AS DOUBLE) AS t
    FROM counts
),
scored AS (
    SELECT *, 2 * (n * ln(n * t / (n_a * n_b))
                   + CASE WHEN n_a > n THEN (n_a - n) * ln((n_a - n) * t / (n_a * (t - n_b))) ELSE 0 END
                   + CASE WHEN n_b > n THEN (n_b - n) * ln((n_b - n) * t / ((t - n_a) * n_b)) ELSE 0 END
                   + CASE WHEN t - n_a - n_b + n > 0 THEN (t - n_a - n_b + n) * ln((t - n_a - n_b + n) * t / ((t - n_a) * (t - n_b))) ELSE 0 END) AS score
    FROM totals WHERE n >= 5 AND n > n_a * n_b / t
)
SELECT a AS first_word, b AS second_word, n, CAST(n_a AS BIGINT) AS n_first, CAST(n_b AS BIGINT) AS n_second, score
FROM scored WHERE score > 10.83
