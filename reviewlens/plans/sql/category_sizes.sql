-- Member records and distinct businesses per normalised category name.
WITH m AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''))) AS category, business_id FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b)
SELECT category, count(*) AS n_records, count(DISTINCT business_id) AS n_businesses FROM m GROUP BY category
