-- Rows with a date and mean stars per calendar year.
SELECT CAST(year(CAST(date AS TIMESTAMP)) AS BIGINT) AS year, count(*) AS n_reviews, avg(CASE WHEN isnan(stars) THEN NULL ELSE stars END) AS avg_stars
FROM reviews WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
