-- Runs of consecutive days with a valid reading below zero: a run starts where the day before has no frost.
WITH readings AS (
    SELECT substr(line, 5, 11) AS station, CAST(try_strptime(substr(line, 16, 8), '%Y%m%d') AS DATE) AS day,
           CAST(substr(line, 88, 5) AS INTEGER) AS t
    FROM weather_lines
    WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
      AND CAST(substr(line, 88, 5) AS INTEGER) <> 9999 AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
      AND regexp_full_match(substr(line, 16, 8), '[0-9]{8}')
),
frost AS (
    SELECT station, day, min(t) AS t FROM readings WHERE day IS NOT NULL GROUP BY station, day HAVING min(t) < 0
),
marked AS (
    SELECT *, CASE WHEN lag(day) OVER (PARTITION BY station ORDER BY day) = day - 1 THEN 0 ELSE 1 END AS starts FROM frost
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY station ORDER BY day) AS run FROM marked
)
SELECT station, min(day) AS first_day, CAST(count(*) AS INTEGER) AS n_days, min(t) AS min_temp_tenths
FROM runs GROUP BY station, run
