-- Daily temperature range (highest minus lowest valid reading) per station and year.
WITH checked AS (
    SELECT record_id, line,
           CASE WHEN length(line) < 93 THEN 'short'
                WHEN NOT regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
                    THEN 'bad_temperature'
           END AS reason
    FROM weather_lines
),
readings AS (
    SELECT record_id,
           substr(line, 5, 11) AS station,
           substr(line, 16, 4) AS year,
           CASE WHEN regexp_full_match(substr(line, 20, 2), '[0-9]{2}')
                THEN CAST(substr(line, 20, 2) AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(substr(line, 22, 2), '[0-9]{2}')
                THEN CAST(substr(line, 22, 2) AS INTEGER) END AS day,
           CAST(substr(line, 88, 5) AS INTEGER) AS temp_tenths,
           substr(line, 93, 1) AS quality
    FROM checked
    WHERE reason IS NULL
),
valid AS (
    SELECT * FROM readings
    WHERE temp_tenths <> 9999 AND quality IN ('0', '1', '4', '5', '9')
)
, days AS (
    SELECT station, year, month, day, max(temp_tenths) - min(temp_tenths) AS r
    FROM valid
    WHERE month IS NOT NULL AND day IS NOT NULL
    GROUP BY station, year, month, day
    HAVING count(*) >= 2
)
SELECT station, year, CAST(count(*) AS BIGINT) AS n_days, avg(r) AS mean_range_tenths,
       max(r) AS max_range_tenths
FROM days GROUP BY station, year
