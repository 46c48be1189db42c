-- The nine meta-model features of the 'restaurants' records (scoring form).
WITH b AS (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses), r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
s AS (SELECT business_id, stddev_samp(stars) AS sd, avg(coalesce(length(text), 0)) AS len FROM r GROUP BY business_id),
g AS (SELECT avg(stars) AS mean FROM b),
c AS (SELECT * FROM b WHERE regexp_matches(categories, 'restaurants', 'i')),
cm AS (SELECT max(review_count) AS mx FROM c),
u AS (SELECT avg(review_count) AS ur, avg(CASE WHEN isnan(average_stars) THEN NULL ELSE average_stars END) AS ua FROM users),
t AS (SELECT c.*, s.sd, s.len, g.mean, cm.mx, u.ur, u.ua, CASE WHEN (CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) IS NULL OR isnan(CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) OR isinf(CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) THEN 0.0 ELSE (CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) END AS nrc, CASE WHEN (stars - mean) IS NULL OR isnan(stars - mean) OR isinf(stars - mean) THEN 0.0 ELSE (stars - mean) END AS dev
      FROM c LEFT JOIN s USING (business_id) CROSS JOIN g CROSS JOIN cm CROSS JOIN u)
SELECT business_id, line_no,
       CASE WHEN (CAST(review_count AS DOUBLE)) IS NULL OR isnan(CAST(review_count AS DOUBLE)) OR isinf(CAST(review_count AS DOUBLE)) THEN 0.0 ELSE (CAST(review_count AS DOUBLE)) END AS business_review_count,
       CASE WHEN (stars) IS NULL OR isnan(stars) OR isinf(stars) THEN 0.0 ELSE (stars) END AS average_business_rating,
       nrc AS normalized_review_count,
       dev AS rating_deviation,
       CASE WHEN (dev * nrc) IS NULL OR isnan(dev * nrc) OR isinf(dev * nrc) THEN 0.0 ELSE (dev * nrc) END AS rating_review_interaction,
       CASE WHEN (sd) IS NULL OR isnan(sd) OR isinf(sd) THEN 0.0 ELSE (sd) END AS std_dev_of_ratings,
       CASE WHEN (len) IS NULL OR isnan(len) OR isinf(len) THEN 0.0 ELSE (len) END AS review_text_avg_length,
       CASE WHEN (ur) IS NULL OR isnan(ur) OR isinf(ur) THEN 0.0 ELSE (ur) END AS user_review_count,
       CASE WHEN (ua) IS NULL OR isnan(ua) OR isinf(ua) THEN 0.0 ELSE (ua) END AS user_average_rating
FROM t
