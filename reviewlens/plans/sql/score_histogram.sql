-- Thirty equal-width bins of the rescaled weighted ratings of the 'restaurants' records.
WITH v AS (SELECT x FROM (SELECT trendiness_score AS x FROM (WITH b AS (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses), r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
s AS (SELECT business_id, coalesce(sum(stars * w), 0) / sum(w) AS wr FROM (SELECT business_id, stars, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM r) q GROUP BY business_id),
p AS (SELECT min(stars) - 1 AS penalty FROM b),
c AS (SELECT b.business_id, b.line_no, b.name, b.stars, b.review_count, coalesce(s.wr, p.penalty) AS score FROM b LEFT JOIN s USING (business_id) CROSS JOIN p WHERE regexp_matches(b.categories, 'restaurants', 'i')),
m AS (SELECT min(score) AS lo, max(score) AS hi FROM c)
SELECT business_id, line_no, name, stars, review_count, score, CASE WHEN hi = lo THEN NULL ELSE 0.5 + (score - lo) * 4.5 / (hi - lo) END AS trendiness_score FROM c CROSS JOIN m) t) q WHERE x IS NOT NULL AND NOT isnan(x)),
r AS (SELECT min(x) AS a0, max(x) AS b0 FROM v),
e AS (SELECT CASE WHEN a0 = b0 THEN a0 - 0.5 ELSE a0 END AS a, CASE WHEN a0 = b0 THEN b0 + 0.5 ELSE b0 END AS b FROM r WHERE a0 IS NOT NULL),
p AS (SELECT a, (b - a) / 30.0 AS w FROM e),
i AS (SELECT x, a, w, CAST(floor((x - a) / w) AS BIGINT) AS i0 FROM v CROSS JOIN p),
j AS (SELECT CASE WHEN x < a + CAST(i0 AS DOUBLE) * w THEN i0 - 1 WHEN x >= a + CAST(i0 + 1 AS DOUBLE) * w THEN i0 + 1 ELSE i0 END AS i1 FROM i),
c AS (SELECT least(greatest(i1, 0), 30 - 1) AS bin, count(*) AS n FROM j GROUP BY 1),
bins AS (SELECT range AS bin FROM range(30))
SELECT bins.bin, a + CAST(bins.bin AS DOUBLE) * w AS lo, a + CAST(bins.bin + 1 AS DOUBLE) * w AS hi, coalesce(c.n, 0) AS n
FROM bins CROSS JOIN p LEFT JOIN c ON c.bin = bins.bin
ORDER BY bins.bin
