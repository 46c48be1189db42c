-- Every pair of businesses that share a category, by great-circle distance; the five nearest open ones of each.
WITH b AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
p AS (SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon, is_open, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, categories FROM b WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
m AS (SELECT DISTINCT lower(regexp_replace(unnest(string_split(coalesce(categories, 'Unknown'), ',')), '^\s+|\s+$', '', 'g')) AS category, business_id FROM p),
s AS (SELECT a.business_id, c.business_id AS competitor_id, count(*) AS shared_categories FROM m a JOIN m c USING (category) WHERE category NOT IN ('', 'unknown') AND a.business_id <> c.business_id GROUP BY ALL),
d AS (SELECT s.*, round(2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - c.lat) / 2), 2) + cos(a.lat) * cos(c.lat) * pow(sin((a.lon - c.lon) / 2), 2)))), 3) AS distance_km, c.stars AS competitor_stars FROM s JOIN p a USING (business_id) JOIN p c ON c.business_id = competitor_id WHERE c.is_open = 1)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS rank, competitor_id, distance_km, shared_categories, competitor_stars FROM d QUALIFY rank <= 5
