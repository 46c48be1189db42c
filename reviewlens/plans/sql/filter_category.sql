-- Cleaned business records whose categories contain 'restaurants', any case.
SELECT * FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b WHERE regexp_matches(categories, 'restaurants', 'i')
