-- Sample standard deviation of stars and mean length of non-null texts per business.
SELECT business_id,
       stddev_samp(CASE WHEN isnan(stars) THEN NULL ELSE stars END) AS std_dev_of_ratings,
       avg(length(text)) AS review_text_avg_length
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
