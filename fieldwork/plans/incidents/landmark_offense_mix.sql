-- Each landmark's offense mix within 100 m against the city-wide mix.
WITH split AS (
    SELECT row_id, line, string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f
    FROM incident_lines
),
view AS (
    SELECT row_id, f,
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
),
c AS (
    SELECT l.landmark_id, t.offense, CAST(count(*) AS BIGINT) AS n
    FROM typed AS t
    JOIN landmarks AS l
      ON sqrt((t.x - l.x) * (t.x - l.x) + (t.y - l.y) * (t.y - l.y)) * CAST(0.3048 AS DOUBLE) < 100.0
    WHERE t.offense <> 'offense' AND t.x IS NOT NULL AND t.y IS NOT NULL
    GROUP BY l.landmark_id, t.offense
),
sites AS (SELECT landmark_id, sum(n) AS site_n FROM c GROUP BY landmark_id),
city AS (
    SELECT offense, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM view WHERE offense <> 'offense') AS city_share
    FROM view WHERE offense <> 'offense' GROUP BY offense
)
SELECT c.landmark_id, c.offense, c.n, CAST(c.n AS DOUBLE) / s.site_n AS share, y.city_share,
       (CAST(c.n AS DOUBLE) / s.site_n) / y.city_share AS lift
FROM c JOIN sites AS s USING (landmark_id) JOIN city AS y USING (offense)
