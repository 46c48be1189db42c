-- Review rows dropped by cleaning, with the first missing column.
SELECT review_id, user_id, business_id, stars, text, date,
       CASE WHEN review_id IS NULL THEN 'review_id' WHEN user_id IS NULL THEN 'user_id' WHEN business_id IS NULL THEN 'business_id'
            WHEN stars IS NULL OR isnan(stars) THEN 'stars' WHEN text IS NULL THEN 'text' ELSE 'date' END AS reason
FROM reviews
WHERE review_id IS NULL OR user_id IS NULL OR business_id IS NULL OR stars IS NULL OR isnan(stars) OR text IS NULL OR date IS NULL
