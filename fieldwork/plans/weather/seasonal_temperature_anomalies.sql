-- Each station-month's mean valid reading against the station's mean for that calendar month.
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
, monthly AS (
    SELECT station, year, month, CAST(count(*) AS BIGINT) AS n_valid, CAST(sum(temp_tenths) AS BIGINT) AS s
    FROM valid WHERE month IS NOT NULL GROUP BY station, year, month
),
normals AS (
    SELECT station, month, CAST(sum(s) AS DOUBLE) / CAST(sum(n_valid) AS DOUBLE) AS normal_tenths
    FROM monthly GROUP BY station, month
)
SELECT m.station, m.year, m.month, m.n_valid, CAST(m.s AS DOUBLE) / CAST(m.n_valid AS DOUBLE) AS mean_tenths,
       n.normal_tenths, CAST(m.s AS DOUBLE) / CAST(m.n_valid AS DOUBLE) - n.normal_tenths AS anomaly_tenths
FROM monthly AS m JOIN normals AS n USING (station, month)
