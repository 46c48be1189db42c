-- Categories by the change in mean stars between the last two full years.
WITH r AS (SELECT review_id, user_id, business_id, stars, text, CAST(date AS TIMESTAMP) AS t FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
m AS (SELECT DISTINCT lower(regexp_replace(unnest(string_split(coalesce(categories, 'Unknown'), ',')), '^\s+|\s+$', '', 'g')) AS category, business_id FROM businesses),
y AS (SELECT max(year(t)) - 1 AS y FROM r),
j AS (SELECT category, year(t) = y AS last, stars FROM r JOIN m USING (business_id) CROSS JOIN y WHERE category <> '' AND year(t) IN (y, y - 1)),
g AS (SELECT category, count(*) FILTER (WHERE NOT last) AS n_before, avg(stars) FILTER (WHERE NOT last) AS avg_before, count(*) FILTER (WHERE last) AS n_last, avg(stars) FILTER (WHERE last) AS avg_last FROM j GROUP BY category)
SELECT row_number() OVER (ORDER BY round(avg_last - avg_before, 6) DESC, category) AS rank, *, round(avg_last - avg_before, 6) AS change FROM g WHERE n_before > 0 AND n_last > 0
