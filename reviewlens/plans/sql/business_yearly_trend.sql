-- Cleaned reviews and their mean stars per business and year.
SELECT business_id, CAST(year(CAST(date AS TIMESTAMP)) AS BIGINT) AS year, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r GROUP BY 1, 2
