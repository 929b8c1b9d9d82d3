-- Records of each station and year whose first copy arrived more than 90 days after the observation.
WITH records AS (
    SELECT line, min(loaded_at) AS arrived FROM weather_feed_lines
    WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
      AND regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
    GROUP BY line
),
timed AS (
    SELECT *, try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') AS observed FROM records
)
SELECT substr(line, 5, 11) AS station, substr(line, 16, 4) AS year, count(*) AS n_records,
       count(*) FILTER (WHERE arrived > observed + INTERVAL 90 DAY) AS n_late
FROM timed WHERE observed IS NOT NULL GROUP BY 1, 2
