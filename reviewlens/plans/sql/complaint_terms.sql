-- Terms whose share among reviews of at most two stars most exceeds that among those of at least four, per category.
WITH r AS (SELECT review_id, user_id, business_id, stars, text, CAST(date AS TIMESTAMP) AS t FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL),
m AS (SELECT DISTINCT lower(regexp_replace(unnest(string_split(coalesce(categories, 'Unknown'), ',')), '^\s+|\s+$', '', 'g')) AS category, business_id FROM businesses),
d AS (SELECT row_number() OVER () AS doc, business_id, stars, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS terms FROM r),
v AS (SELECT term FROM (SELECT unnest(terms) AS term FROM d) q GROUP BY term ORDER BY count(*) DESC, term LIMIT 1000),
c AS (SELECT category, doc, stars <= 2 AS low, terms FROM d JOIN m USING (business_id) WHERE category <> '' AND (stars <= 2 OR stars >= 4)),
n AS (SELECT category, count(*) FILTER (WHERE low) AS n_low, count(*) FILTER (WHERE NOT low) AS n_high FROM c GROUP BY category),
h AS (SELECT category, term, count(*) FILTER (WHERE low) AS low, count(*) FILTER (WHERE NOT low) AS high FROM (SELECT category, low, unnest(list_distinct(terms)) AS term FROM c) q SEMI JOIN v USING (term) GROUP BY category, term),
s AS (SELECT category, term, low / n_low AS low_share, high / n_high AS high_share, round(low / n_low - high / n_high, 6) AS excess FROM h JOIN n USING (category) WHERE n_low > 0 AND n_high > 0)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY excess DESC, term) AS term_rank, term, low_share, high_share, excess FROM s WHERE excess > 0 QUALIFY term_rank <= 10
