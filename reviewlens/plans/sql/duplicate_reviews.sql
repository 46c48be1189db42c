-- Review ids on two or more rows, with the number of distinct whole rows among them.
WITH n AS (SELECT review_id, count(*) AS n_rows FROM reviews GROUP BY review_id HAVING count(*) >= 2),
d AS (SELECT review_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM reviews) q GROUP BY review_id)
SELECT n.review_id, n.n_rows, d.n_distinct_rows FROM n JOIN d USING (review_id)
