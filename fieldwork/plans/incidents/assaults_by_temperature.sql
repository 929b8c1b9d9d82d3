-- Aggravated assaults on days of each temperature band, for stations within 5 degrees of the city.
WITH reports AS (
    SELECT DISTINCT line, string_split(line, chr(9)) AS f FROM incident_lines
),
assaults AS (
    SELECT line, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS xt, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS yt, regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS date
    FROM reports WHERE lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) = 'aggravated assault'
),
dated AS (
    SELECT line, xt, yt, CAST(CASE
        WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')
        WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
            THEN try_strptime(regexp_replace(date, '([0-9]+)\z', '20\1'), '%m/%d/%Y')
        WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')
        END AS DATE) AS day
    FROM assaults
),
readings AS (
    SELECT line, CAST(substr(line, 88, 5) AS INTEGER) AS t FROM weather_feed_lines
    WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
      AND CAST(substr(line, 88, 5) AS INTEGER) <> 9999 AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
),
days AS (
    SELECT CAST(try_strptime(substr(line, 16, 8), '%Y%m%d') AS DATE) AS day, max(t) AS high FROM readings
    WHERE regexp_full_match(substr(line, 16, 8), '[0-9]{8}')
      AND abs(TRY_CAST(substr(line, 29, 6) AS INTEGER) - 40440) <= 5000
      AND abs(TRY_CAST(substr(line, 35, 7) AS INTEGER) + 79950) <= 5000
    GROUP BY 1
),
per_day AS (SELECT day, count(*) AS n FROM dated WHERE day IS NOT NULL GROUP BY day),
joined AS (
    SELECT CAST(floor(high / 50.0) * 5 AS INTEGER) AS band_c, coalesce(n, 0) AS n
    FROM days LEFT JOIN per_day USING (day)
    WHERE day BETWEEN (SELECT min(day) FROM per_day) AND (SELECT max(day) FROM per_day)
)
SELECT band_c, count(*) AS n_days, CAST(sum(n) AS BIGINT) AS n_assaults, sum(n) / count(*) AS assaults_per_day
FROM joined GROUP BY band_c
