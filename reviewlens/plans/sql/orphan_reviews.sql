-- Review rows with a null business id or one found in no business record.
SELECT review_id, business_id, 'null_business' AS reason FROM reviews WHERE business_id IS NULL
UNION ALL
SELECT review_id, business_id, 'unknown_business' AS reason FROM reviews
WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
