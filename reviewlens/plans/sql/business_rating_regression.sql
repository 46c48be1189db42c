-- Least-squares line of declared stars on declared review count (slope 0 and the mean if the count is constant).
WITH d AS (SELECT CAST(review_count AS DOUBLE) AS x, stars AS y FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b WHERE stars IS NOT NULL AND review_count IS NOT NULL)
SELECT CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) = 0 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
       count(*) AS n_rows
FROM d
