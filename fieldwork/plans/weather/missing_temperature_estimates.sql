-- Each missing reading on the line between the valid readings at or before and at or after its minute.
WITH records AS (
    SELECT record_id, substr(line, 5, 11) AS station, try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') AS seen,
           CAST(substr(line, 88, 5) AS INTEGER) AS t, substr(line, 93, 1) AS quality
    FROM weather_lines
    WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}|[0-9]{5}') AND regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
),
valid AS (
    SELECT station, seen, avg(t) AS t FROM records WHERE seen IS NOT NULL AND t <> 9999 AND quality IN ('0', '1', '4', '5', '9') GROUP BY station, seen
),
missing AS (
    SELECT record_id, station, seen FROM records WHERE seen IS NOT NULL AND t = 9999
),
earlier AS (
    SELECT m.*, v.seen AS at_a, v.t AS a FROM missing m ASOF LEFT JOIN valid v ON m.station = v.station AND m.seen >= v.seen
),
both_sides AS (
    SELECT e.*, v.seen AS at_b, v.t AS b FROM earlier e ASOF LEFT JOIN valid v ON e.station = v.station AND e.seen <= v.seen
)
SELECT record_id, station,
       CASE WHEN at_a = at_b THEN a ELSE a + (b - a) * date_diff('minute', at_a, seen) / date_diff('minute', at_a, at_b) END AS est_tenths,
       date_diff('minute', at_a, at_b) AS gap_minutes
FROM both_sides
