-- The nine meta-model features and the label of every cleaned business record (training form).
WITH i AS (WITH e AS (WITH b AS (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses), r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
s AS (SELECT business_id, coalesce(sum(stars * w), 0) / sum(w) AS weighted_rating, stddev_samp(stars) AS std_dev_of_ratings, avg(length(text)) AS review_text_avg_length
      FROM (SELECT business_id, stars, text, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM r) q GROUP BY business_id)
SELECT b.*, s.weighted_rating, s.std_dev_of_ratings, s.review_text_avg_length FROM b LEFT JOIN s USING (business_id)), p AS (SELECT min(stars) - 1 AS penalty FROM e)
SELECT e.business_id, e.line_no, e.name, e.stars, e.categories, e.review_count, coalesce(e.weighted_rating, p.penalty) AS weighted_rating,
       coalesce(e.std_dev_of_ratings, 0) AS std_dev_of_ratings, coalesce(e.review_text_avg_length, 0) AS review_text_avg_length
FROM e CROSS JOIN p),
g AS (SELECT avg(weighted_rating) AS mean, max(review_count) AS mx FROM i),
u AS (SELECT avg(review_count) AS ur, avg(CASE WHEN isnan(average_stars) THEN NULL ELSE average_stars END) AS ua FROM users),
t AS (SELECT i.*, g.*, u.*, CASE WHEN (CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) IS NULL OR isnan(CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) OR isinf(CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) THEN 0.0 ELSE (CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) END AS nrc, CASE WHEN (weighted_rating - mean) IS NULL OR isnan(weighted_rating - mean) OR isinf(weighted_rating - mean) THEN 0.0 ELSE (weighted_rating - mean) END AS dev FROM i CROSS JOIN g CROSS JOIN u)
SELECT business_id, line_no,
       CASE WHEN (CAST(review_count AS DOUBLE)) IS NULL OR isnan(CAST(review_count AS DOUBLE)) OR isinf(CAST(review_count AS DOUBLE)) THEN 0.0 ELSE (CAST(review_count AS DOUBLE)) END AS business_review_count,
       CASE WHEN (weighted_rating) IS NULL OR isnan(weighted_rating) OR isinf(weighted_rating) THEN 0.0 ELSE (weighted_rating) END AS average_business_rating,
       nrc AS normalized_review_count,
       dev AS rating_deviation,
       CASE WHEN (dev * nrc) IS NULL OR isnan(dev * nrc) OR isinf(dev * nrc) THEN 0.0 ELSE (dev * nrc) END AS rating_review_interaction,
       CASE WHEN (std_dev_of_ratings) IS NULL OR isnan(std_dev_of_ratings) OR isinf(std_dev_of_ratings) THEN 0.0 ELSE (std_dev_of_ratings) END AS std_dev_of_ratings,
       CASE WHEN (review_text_avg_length) IS NULL OR isnan(review_text_avg_length) OR isinf(review_text_avg_length) THEN 0.0 ELSE (review_text_avg_length) END AS review_text_avg_length,
       CASE WHEN (ur) IS NULL OR isnan(ur) OR isinf(ur) THEN 0.0 ELSE (ur) END AS user_review_count,
       CASE WHEN (ua) IS NULL OR isnan(ua) OR isinf(ua) THEN 0.0 ELSE (ua) END AS user_average_rating,
       CASE WHEN (weighted_rating) IS NULL OR isnan(weighted_rating) OR isinf(weighted_rating) THEN 0.0 ELSE (weighted_rating) END AS label
FROM t
