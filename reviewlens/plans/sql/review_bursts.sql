-- For each review, the business's reviews of the seven days from it; the fullest such span of each business.
WITH r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
d AS (SELECT business_id, stars, CAST(date AS TIMESTAMP) AS t FROM (SELECT DISTINCT * FROM r)),
s AS (SELECT a.business_id, a.t AS span_start, count(*) AS n_reviews, avg(c.stars) AS avg_stars FROM (SELECT DISTINCT business_id, t FROM d) a JOIN d c ON a.business_id = c.business_id AND c.t >= a.t AND c.t < a.t + INTERVAL 168 HOUR GROUP BY ALL),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY n_reviews DESC, span_start) = 1)
SELECT b.*, count(d.t) AS n_other, avg(d.stars) AS other_avg_stars FROM b LEFT JOIN d ON d.business_id = b.business_id AND (d.t < span_start OR d.t >= span_start + INTERVAL 168 HOUR) GROUP BY ALL
