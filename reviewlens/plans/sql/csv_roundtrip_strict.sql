-- Cleaned businesses after a CSV round trip: empty strings come back null.
SELECT nullif(business_id, '') AS business_id, nullif(name, '') AS name, stars, nullif(categories, '') AS categories, review_count, line_no FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b
