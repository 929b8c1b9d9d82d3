-- Line classes of both incident feeds; each line in the first class that applies.
WITH lines AS (
    SELECT 'incident_lines' AS source, 5 AS need,
           string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f
    FROM incident_lines
    UNION ALL
    SELECT 'geo_incident_lines' AS source, 9 AS need,
           string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f
    FROM geo_incident_lines
),
vals AS (
    SELECT source, need, f,
           [regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
            regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
            regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
            regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')] AS t
    FROM lines
),
ok AS (
    SELECT source, need, f,
           list_transform(t, lambda v: coalesce(
               regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(v AS DOUBLE)), false)) AS good
    FROM vals
),
classed AS (
    SELECT source,
           CASE WHEN coalesce(f[1] = 'X' AND f[5] = 'OFFENSE', false) THEN 'header'
                WHEN len(f) < need THEN 'short'
                WHEN NOT (good[1] AND good[2]) THEN 'bad_xy'
                WHEN need = 9 AND NOT (good[3] AND good[4]) THEN 'bad_latlon'
                ELSE 'ok' END AS cls
    FROM ok
)
SELECT source, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE cls = 'header') AS BIGINT) AS n_header,
       CAST(count(*) FILTER (WHERE cls = 'short') AS BIGINT) AS n_short,
       CAST(count(*) FILTER (WHERE cls = 'bad_xy') AS BIGINT) AS n_bad_xy,
       CAST(count(*) FILTER (WHERE cls = 'bad_latlon') AS BIGINT) AS n_bad_latlon,
       CAST(count(*) FILTER (WHERE cls = 'ok') AS BIGINT) AS n_ok
FROM classed GROUP BY source
