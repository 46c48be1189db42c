-- Review-count share, deviation from the mean stars and their product, zero when undefined.
WITH b AS (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses), g AS (SELECT avg(stars) AS mean, max(review_count) AS mx FROM b),
t AS (SELECT business_id, line_no, CASE WHEN (CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) IS NULL OR isnan(CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) OR isinf(CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) THEN 0.0 ELSE (CAST(review_count AS DOUBLE) / NULLIF(CAST(mx AS DOUBLE), 0)) END AS nrc, CASE WHEN (stars - mean) IS NULL OR isnan(stars - mean) OR isinf(stars - mean) THEN 0.0 ELSE (stars - mean) END AS dev FROM b CROSS JOIN g)
SELECT business_id, line_no, nrc AS normalized_review_count, dev AS rating_deviation, CASE WHEN (dev * nrc) IS NULL OR isnan(dev * nrc) OR isinf(dev * nrc) THEN 0.0 ELSE (dev * nrc) END AS rating_review_interaction FROM t
