-- Years inside each station's span of valid years that have no valid reading.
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
           CAST(substr(line, 88, 5) AS INTEGER) AS temp_tenths,
           substr(line, 93, 1) AS quality
    FROM checked
    WHERE reason IS NULL
),
valid AS (
    SELECT * FROM readings
    WHERE temp_tenths <> 9999 AND quality IN ('0', '1', '4', '5', '9')
)
, present AS (
    SELECT DISTINCT station, TRY_CAST(year AS INTEGER) AS y FROM valid WHERE TRY_CAST(year AS INTEGER) IS NOT NULL
),
spans AS (SELECT station, min(y) AS lo, max(y) AS hi FROM present GROUP BY station),
calendar AS (SELECT station, unnest(generate_series(lo, hi)) AS y FROM spans)
SELECT c.station, lpad(CAST(c.y AS VARCHAR), 4, '0') AS year
FROM calendar AS c
WHERE NOT EXISTS (SELECT 1 FROM present AS p WHERE p.station = c.station AND p.y = c.y)
