-- Mean stars per business, and corrected for its reviewers' usual ratings.
WITH r AS (SELECT review_id, user_id, business_id, stars, text, CAST(date AS TIMESTAMP) AS t FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
u AS (SELECT user_id, average_stars AS a FROM users WHERE average_stars IS NOT NULL AND NOT isnan(average_stars))
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars, (SELECT avg(a) FROM u) + avg(stars - a) AS adjusted_rating FROM r JOIN u USING (user_id) GROUP BY business_id
