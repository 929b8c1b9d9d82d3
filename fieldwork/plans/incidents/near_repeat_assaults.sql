-- Pairs of aggravated assaults within 100 m, by the days between them; every pair is tested.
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
placed AS (
    SELECT line, day, TRY_CAST(xt AS DOUBLE) AS x, TRY_CAST(yt AS DOUBLE) AS y FROM dated
    WHERE day IS NOT NULL AND regexp_full_match(xt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(yt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
pairs AS (
    SELECT abs(date_diff('day', a.day, b.day)) AS days_apart, count(*) AS n
    FROM placed a JOIN placed b ON a.line < b.line AND abs(date_diff('day', a.day, b.day)) <= 28
    WHERE isfinite(a.x) AND isfinite(a.y) AND isfinite(b.x) AND isfinite(b.y)
      AND NOT (a.x = 0 AND a.y = 0) AND NOT (b.x = 0 AND b.y = 0)
      AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) * CAST(0.3048 AS DOUBLE) < 100.0
    GROUP BY 1
)
SELECT CAST(d AS INTEGER) AS days_apart, CAST(coalesce(n, 0) AS BIGINT) AS n_pairs
FROM range(29) AS days(d) LEFT JOIN pairs ON d = days_apart
