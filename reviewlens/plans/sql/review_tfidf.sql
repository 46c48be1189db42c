-- Normalised TF-IDF weight of every (cleaned review, vocabulary term) pair with a positive count.
WITH d AS (SELECT row_number() OVER () AS doc, review_id, business_id, text FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r),
t AS (SELECT doc, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM d),
s AS (SELECT term, count(*) AS total_count, count(DISTINCT doc) AS doc_freq FROM t GROUP BY term),
n AS (SELECT count(*) AS n FROM d),
top AS (SELECT * FROM s ORDER BY total_count DESC, term ASC LIMIT 1000),
v AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, total_count, doc_freq, ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM top CROSS JOIN n),
tf AS (SELECT t.doc, d.review_id, d.business_id, t.term, count(*) AS tf FROM t JOIN d USING (doc) WHERE t.term IN (SELECT term FROM v) GROUP BY 1, 2, 3, 4),
raw AS (SELECT tf.*, tf.tf * v.idf AS x FROM tf JOIN v USING (term)),
w AS (SELECT doc, review_id, business_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY doc)) AS weight FROM raw)
SELECT review_id, term, weight FROM w
