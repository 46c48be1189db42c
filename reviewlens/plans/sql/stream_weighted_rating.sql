-- Length-weighted rating and row count per business over the cleaned reviews.
SELECT business_id, coalesce(sum(stars * w), 0) / sum(w) AS weighted_rating, count(*) AS n_reviews
FROM (SELECT business_id, stars, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r) q GROUP BY business_id
