-- Per category, the last full year's mean stars of the ten businesses rated best before it, and of the others.
WITH r AS (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
y AS (SELECT max(year(CAST(date AS TIMESTAMP))) - 1 AS y FROM r),
e AS (SELECT business_id, stars, greatest(length(text), 1) AS w, year(CAST(date AS TIMESTAMP)) - y AS age FROM r CROSS JOIN y),
g AS (SELECT business_id, round(sum(stars * w) FILTER (WHERE age < 0) / sum(w) FILTER (WHERE age < 0), 6) AS rating, count(*) FILTER (WHERE age < 0) AS n, avg(stars) FILTER (WHERE age = 0) AS result FROM e GROUP BY ALL HAVING n > 0),
m AS (SELECT DISTINCT lower(regexp_replace(unnest(string_split(coalesce(categories, 'Unknown'), ',')), '^\s+|\s+$', '', 'g')) AS category, business_id FROM businesses),
k AS (SELECT category, result, row_number() OVER (PARTITION BY category ORDER BY rating DESC, n DESC, business_id) <= 10 AS top FROM m JOIN g USING (business_id) WHERE category <> '')
SELECT category, count(result) FILTER (WHERE top) AS n_top, avg(result) FILTER (WHERE top) AS top_avg, count(result) FILTER (WHERE NOT top) AS n_rest, avg(result) FILTER (WHERE NOT top) AS rest_avg, round(top_avg - rest_avg, 6) AS lift FROM k GROUP BY category
