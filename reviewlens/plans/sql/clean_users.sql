-- Cleaned users: four columns, NaN average_stars as null.
SELECT user_id, review_count, CASE WHEN isnan(average_stars) THEN NULL ELSE average_stars END AS average_stars, fans FROM users
