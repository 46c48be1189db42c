-- Mean review stars per calendar year of the review date.
SELECT CAST(year(CAST(date AS TIMESTAMP)) AS BIGINT) AS year, avg(CASE WHEN isnan(stars) THEN NULL ELSE stars END) AS avg_stars
FROM reviews WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
