-- Cleaned business records with weighted rating, star spread and mean text length of their cleaned reviews.
SELECT business_id, line_no, stars, review_count, weighted_rating, std_dev_of_ratings, review_text_avg_length FROM (WITH b AS (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses), r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
s AS (SELECT business_id, coalesce(sum(stars * w), 0) / sum(w) AS weighted_rating, stddev_samp(stars) AS std_dev_of_ratings, avg(length(text)) AS review_text_avg_length
      FROM (SELECT business_id, stars, text, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM r) q GROUP BY business_id)
SELECT b.*, s.weighted_rating, s.std_dev_of_ratings, s.review_text_avg_length FROM b LEFT JOIN s USING (business_id)) t
