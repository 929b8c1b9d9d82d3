-- Placemarks of aggravated assaults within 100 m of the centre, numbered by report id.
WITH split AS (
    SELECT row_id, string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f
    FROM geo_incident_lines
),
trimmed AS (
    SELECT row_id, f,
           lower(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS offense,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS xt,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS yt,
           regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS street,
           regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS date,
           regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS lat,
           regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS lon
    FROM split
    WHERE len(f) >= 9
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(xt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(xt AS DOUBLE)) THEN TRY_CAST(xt AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(yt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(yt AS DOUBLE)) THEN TRY_CAST(yt AS DOUBLE) END AS y,
           regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(lat AS DOUBLE))
               AND regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(lon AS DOUBLE)) AS latlon_ok
    FROM trimmed
),
usable AS (
    SELECT row_id, x, y,
           replace(replace(replace(replace(replace(street || ' on ' || date,
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') AS description,
           lon || ',' || lat || ',0' AS coordinates
    FROM typed
    WHERE offense = 'aggravated assault' AND latlon_ok AND x IS NOT NULL AND y IS NOT NULL
),
near AS (
    SELECT * FROM usable
    WHERE sqrt((x - CAST(1354326.897 AS DOUBLE)) * (x - CAST(1354326.897 AS DOUBLE))
               + (y - CAST(411447.7828 AS DOUBLE)) * (y - CAST(411447.7828 AS DOUBLE)))
          * CAST(0.3048 AS DOUBLE) < 100.0
)
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS idx,
       'Aggravated Assault ' || CAST(row_number() OVER (ORDER BY row_id) AS VARCHAR) AS name,
       description, coordinates
FROM near
