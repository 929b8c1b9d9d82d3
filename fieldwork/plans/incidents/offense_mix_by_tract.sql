-- Each offense's share of a tract's reports against its city-wide share.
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
)
, counts AS (
    SELECT tract, offense, CAST(count(*) AS BIGINT) AS n
    FROM view WHERE offense <> 'offense' AND tract IS NOT NULL GROUP BY tract, offense
),
tracts AS (SELECT tract, sum(n) AS tract_n FROM counts GROUP BY tract),
city AS (
    SELECT offense, CAST(sum(n) AS DOUBLE) / (SELECT sum(n) FROM counts) AS city_share
    FROM counts GROUP BY offense
)
SELECT c.tract, c.offense, c.n, CAST(c.n AS DOUBLE) / t.tract_n AS share, y.city_share,
       (CAST(c.n AS DOUBLE) / t.tract_n) / y.city_share AS lift
FROM counts AS c JOIN tracts AS t USING (tract) JOIN city AS y USING (offense)
