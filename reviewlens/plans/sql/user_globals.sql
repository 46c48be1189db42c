-- Means of declared review count and average stars over all users.
SELECT avg(review_count) AS mean_review_count, avg(CASE WHEN isnan(average_stars) THEN NULL ELSE average_stars END) AS mean_average_stars FROM users
