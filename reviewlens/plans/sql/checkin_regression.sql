-- Least-squares line of each check-in record's count on itself.
WITH d AS (SELECT CAST(CASE WHEN date IS NULL THEN NULL ELSE CAST(len(string_split(date, ',')) AS BIGINT) END AS DOUBLE) AS x FROM checkins WHERE date IS NOT NULL)
SELECT CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE regr_slope(x, x) END AS slope,
       CASE WHEN var_pop(x) = 0 THEN avg(x) ELSE regr_intercept(x, x) END AS intercept,
       count(*) AS n_rows
FROM d
