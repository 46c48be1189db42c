-- Sample standard deviation of stars and mean text length (null text as 0) per business.
SELECT business_id,
       stddev_samp(CASE WHEN isnan(stars) THEN NULL ELSE stars END) AS std_dev_of_ratings,
       avg(coalesce(length(text), 0)) AS review_text_avg_length
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
