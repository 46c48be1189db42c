-- Minimum and mean declared stars and maximum declared review count.
SELECT min(stars) AS min_stars, avg(stars) AS mean_stars, max(review_count) AS max_review_count FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b
