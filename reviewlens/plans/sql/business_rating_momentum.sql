-- Per business: all-time weighted rating against that of the 365 days ending at the newest cleaned review.
WITH r AS (SELECT business_id, stars, CAST(date AS TIMESTAMP) AS t, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) c),
cut AS (SELECT max(t) - INTERVAL 365 DAY AS cutoff FROM r),
a AS (SELECT business_id, count(*) AS n_reviews, CAST(sum(CASE WHEN t > cutoff THEN 1 ELSE 0 END) AS BIGINT) AS n_recent,
             sum(stars * w) / sum(w) AS weighted_rating,
             sum(CASE WHEN t > cutoff THEN stars * w END) / sum(CASE WHEN t > cutoff THEN w END) AS recent_weighted_rating
      FROM r CROSS JOIN cut GROUP BY business_id)
SELECT *, recent_weighted_rating - weighted_rating AS momentum FROM a
