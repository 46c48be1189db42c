-- Per category name, the ten records with the best imputed length-weighted rating.
WITH i AS (WITH e AS (WITH b AS (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses), r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
s AS (SELECT business_id, coalesce(sum(stars * w), 0) / sum(w) AS weighted_rating, stddev_samp(stars) AS std_dev_of_ratings, avg(length(text)) AS review_text_avg_length
      FROM (SELECT business_id, stars, text, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM r) q GROUP BY business_id)
SELECT b.*, s.weighted_rating, s.std_dev_of_ratings, s.review_text_avg_length FROM b LEFT JOIN s USING (business_id)), p AS (SELECT min(stars) - 1 AS penalty FROM e)
SELECT e.business_id, e.line_no, e.name, e.stars, e.categories, e.review_count, coalesce(e.weighted_rating, p.penalty) AS weighted_rating,
       coalesce(e.std_dev_of_ratings, 0) AS std_dev_of_ratings, coalesce(e.review_text_avg_length, 0) AS review_text_avg_length
FROM e CROSS JOIN p),
m AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''))) AS category, business_id, line_no, stars, review_count, weighted_rating FROM i),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY weighted_rating DESC NULLS LAST, stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id ASC, line_no ASC) AS rank FROM m)
SELECT category, CAST(rank AS BIGINT) AS rank, business_id, line_no, weighted_rating FROM k WHERE rank <= 10
