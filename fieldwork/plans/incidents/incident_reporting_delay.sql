-- Days from incident date to arrival, per feed file and offense.
WITH split AS (
    SELECT row_id, line, file_name, received_at,
           string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f
    FROM incident_lines
),
view AS (
    SELECT row_id, f, file_name, received_at,
           lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS offense,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS xt,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS yt,
           regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS street,
           regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS date,
           nullif(regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '') AS tract
    FROM split
    WHERE len(f) >= 5
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(xt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(xt AS DOUBLE)) THEN TRY_CAST(xt AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(yt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(yt AS DOUBLE)) THEN TRY_CAST(yt AS DOUBLE) END AS y
    FROM view
),
located AS (
    SELECT *,
           sqrt((x - CAST(1354326.897 AS DOUBLE)) * (x - CAST(1354326.897 AS DOUBLE))
                + (y - CAST(411447.7828 AS DOUBLE)) * (y - CAST(411447.7828 AS DOUBLE)))
               * CAST(0.3048 AS DOUBLE) AS distance_m
    FROM typed
    WHERE x IS NOT NULL AND y IS NOT NULL
)
, parts AS (
    SELECT file_name, offense, received_at,
           CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})') THEN 'us'
                WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso' END AS shape,
           string_split(date, '/') AS us, string_split(date, '-') AS iso
    FROM view WHERE offense <> 'offense'
),
ymd AS (
    SELECT file_name, offense, received_at,
           CASE WHEN shape = 'us' AND length(us[3]) = 2 THEN 2000 + CAST(us[3] AS INTEGER)
                WHEN shape = 'us' THEN CAST(us[3] AS INTEGER)
                WHEN shape = 'iso' THEN CAST(iso[1] AS INTEGER) END AS y,
           CASE WHEN shape = 'us' THEN CAST(us[1] AS INTEGER)
                WHEN shape = 'iso' THEN CAST(iso[2] AS INTEGER) END AS m,
           CASE WHEN shape = 'us' THEN CAST(us[2] AS INTEGER)
                WHEN shape = 'iso' THEN CAST(iso[3] AS INTEGER) END AS d
    FROM parts
),
delays AS (
    SELECT file_name, offense,
           date_diff('day', CAST(try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') AS DATE),
                     CAST(received_at AS DATE)) AS delay
    FROM ymd WHERE y IS NOT NULL
)
SELECT file_name, offense, CAST(count(*) FILTER (WHERE delay >= 0) AS BIGINT) AS n,
       avg(delay) FILTER (WHERE delay >= 0) AS mean_delay_days,
       max(delay) FILTER (WHERE delay >= 0) AS max_delay_days,
       CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS n_misdated
FROM delays WHERE delay IS NOT NULL
GROUP BY file_name, offense
