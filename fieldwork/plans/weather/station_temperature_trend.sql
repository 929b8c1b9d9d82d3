-- Slope of each station's yearly mean readings, in tenths of a degree per decade.
WITH readings AS (
    SELECT substr(line, 5, 11) AS station, CAST(substr(line, 16, 4) AS INTEGER) AS year, CAST(substr(line, 88, 5) AS INTEGER) AS t
    FROM weather_lines
    WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
      AND CAST(substr(line, 88, 5) AS INTEGER) <> 9999 AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
      AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
),
yearly AS (SELECT station, year, avg(t) AS mean FROM readings GROUP BY station, year)
SELECT station, count(*) AS n_years, 10 * regr_slope(mean, year) AS trend_tenths_per_decade
FROM yearly GROUP BY station HAVING count(*) >= 2
