-- Reports without usable coordinates, with the median place of the placed reports from their address.
WITH split AS (
    SELECT row_id, string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f FROM incident_lines
),
trimmed AS (
    SELECT row_id, list_transform(f, lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS f FROM split WHERE len(f) >= 5
),
reports AS (
    SELECT row_id, lower(f[4]) AS address,
           CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[1] AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END AS y
    FROM trimmed WHERE lower(f[5]) <> 'offense'
),
marked AS (
    SELECT *, coalesce(isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0), false) AS placed FROM reports
),
known AS (
    SELECT address, count(*) AS n, median(x) AS x_est, median(y) AS y_est FROM marked WHERE placed AND address <> '' GROUP BY address
)
SELECT row_id, marked.address, coalesce(n, 0) AS n_placed, x_est, y_est
FROM marked LEFT JOIN known ON marked.address = known.address WHERE NOT placed
