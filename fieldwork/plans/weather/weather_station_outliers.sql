-- Valid readings more than 3 standard deviations from their station-month mean.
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
, sums AS (
    SELECT station, month, CAST(count(*) AS BIGINT) AS n, CAST(sum(temp_tenths) AS BIGINT) AS s,
           CAST(sum(CAST(temp_tenths AS BIGINT) * temp_tenths) AS BIGINT) AS q
    FROM valid WHERE month IS NOT NULL GROUP BY station, month
),
stats AS (
    SELECT station, month, CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS mean_tenths,
           sqrt(CAST(CAST(n AS HUGEINT) * q - CAST(s AS HUGEINT) * s AS DOUBLE)
                / CAST(n * (n - 1) AS DOUBLE)) AS std_tenths
    FROM sums
    WHERE n >= 2 AND CAST(n AS HUGEINT) * q - CAST(s AS HUGEINT) * s > 0
),
scored AS (
    SELECT v.record_id, v.station, v.year, v.month, v.temp_tenths, s.mean_tenths, s.std_tenths,
           (v.temp_tenths - s.mean_tenths) / s.std_tenths AS z
    FROM valid AS v JOIN stats AS s USING (station, month)
)
SELECT * FROM scored WHERE abs(z) > 3.0
