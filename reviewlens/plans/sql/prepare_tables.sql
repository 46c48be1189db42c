-- Rows of each stored cleaned table.
SELECT 'business' AS table_name, count(*) AS row_count FROM businesses
UNION ALL SELECT 'reviews', count(*) FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r
UNION ALL SELECT 'users', count(*) FROM users
