-- Tip rows, distinct authors, first and last tip and compliments per business id of the tips.
SELECT business_id, count(*) AS n_tips, count(DISTINCT user_id) AS n_users, min(CAST(date AS TIMESTAMP)) AS first_tip,
       max(CAST(date AS TIMESTAMP)) AS last_tip, CAST(sum(compliment_count) AS BIGINT) AS total_compliments
FROM tips GROUP BY business_id
