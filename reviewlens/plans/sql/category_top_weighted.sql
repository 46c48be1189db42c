-- Ten 'restaurants' records with the best (imputed) length-weighted rating.
SELECT business_id, name, stars, review_count, score AS weighted_rating FROM (WITH b AS (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses), r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
s AS (SELECT business_id, coalesce(sum(stars * w), 0) / sum(w) AS wr FROM (SELECT business_id, stars, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM r) q GROUP BY business_id),
p AS (SELECT min(stars) - 1 AS penalty FROM b),
c AS (SELECT b.business_id, b.line_no, b.name, b.stars, b.review_count, coalesce(s.wr, p.penalty) AS score FROM b LEFT JOIN s USING (business_id) CROSS JOIN p WHERE regexp_matches(b.categories, 'restaurants', 'i')),
m AS (SELECT min(score) AS lo, max(score) AS hi FROM c)
SELECT business_id, line_no, name, stars, review_count, score, CASE WHEN hi = lo THEN NULL ELSE 0.5 + (score - lo) * 4.5 / (hi - lo) END AS trendiness_score FROM c CROSS JOIN m) t
ORDER BY score DESC NULLS LAST, stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id ASC, line_no ASC
LIMIT 10
