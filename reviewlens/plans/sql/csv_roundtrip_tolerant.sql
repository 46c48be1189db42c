-- Cleaned reviews after a CSV round trip: empty strings come back null.
SELECT nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id, nullif(business_id, '') AS business_id, stars, nullif(text, '') AS text, nullif(date, '') AS date FROM (SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL) r
