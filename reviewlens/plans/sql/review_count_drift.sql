-- Declared review count of the latest record against the cleaned reviews present, per business id.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS k FROM businesses) q WHERE k = 1), c AS (SELECT business_id, count(*) AS n FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r GROUP BY business_id)
SELECT l.business_id, l.review_count AS declared_count, coalesce(c.n, 0) AS counted_reviews, l.review_count - coalesce(c.n, 0) AS difference
FROM l LEFT JOIN c USING (business_id)
