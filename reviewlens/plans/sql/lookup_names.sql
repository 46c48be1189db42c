-- Each cleaned record with the name of the latest raw record of its business id.
SELECT b.business_id, b.line_no, l.name FROM (SELECT business_id, name, CASE WHEN isnan(stars) THEN NULL ELSE stars END AS stars, coalesce(categories, 'Unknown') AS categories, review_count, line_no FROM businesses) b LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS k FROM businesses) q WHERE k = 1) l USING (business_id)
