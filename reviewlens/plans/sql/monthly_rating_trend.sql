-- Review rows and mean stars per calendar month.
SELECT strftime(CAST(date AS TIMESTAMP), '%Y-%m') AS month, count(*) AS n_reviews, avg(CASE WHEN isnan(stars) THEN NULL ELSE stars END) AS avg_stars
FROM reviews WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
