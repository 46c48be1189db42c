-- Review rows with none of the six kept columns missing (NaN stars counts as missing).
SELECT review_id, user_id, business_id, stars, text, date FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND text IS NOT NULL AND date IS NOT NULL
