-- One row per business id: latest record, review rows, weighted rating of cleaned reviews, check-ins and tips.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS k FROM businesses) q WHERE k = 1),
rr AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id),
w AS (SELECT business_id, coalesce(sum(stars * w), 0) / sum(w) AS weighted_rating FROM (SELECT business_id, stars, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r) q GROUP BY business_id),
c AS (SELECT business_id, sum(CASE WHEN date IS NULL THEN NULL ELSE CAST(len(string_split(date, ',')) AS BIGINT) END) AS total FROM checkins GROUP BY business_id),
t AS (SELECT business_id, count(*) AS n FROM tips GROUP BY business_id)
SELECT l.business_id, l.name, CASE WHEN isnan(l.stars) THEN NULL ELSE l.stars END AS stars, l.review_count,
       coalesce(rr.n, 0) AS n_review_rows, w.weighted_rating, CAST(coalesce(c.total, 0) AS BIGINT) AS checkin_total, coalesce(t.n, 0) AS tip_count
FROM l LEFT JOIN rr USING (business_id) LEFT JOIN w USING (business_id) LEFT JOIN c USING (business_id) LEFT JOIN t USING (business_id)
