-- Per business: cleaned reviews, those by users with an elite year, and their share.
WITH r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL), e AS (SELECT user_id FROM users WHERE trim(coalesce(elite, '')) <> '')
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM e)) AS n_elite_reviews,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT user_id FROM e)) AS DOUBLE) / count(*) AS elite_share
FROM r GROUP BY business_id
