-- Cleaned reviews and mean stars per year for businesses with a 'restaurants' record.
SELECT CAST(year(CAST(date AS TIMESTAMP)) AS BIGINT) AS year, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r
WHERE business_id IN (SELECT business_id FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b WHERE regexp_matches(categories, 'restaurants', 'i'))
GROUP BY 1 ORDER BY 1
