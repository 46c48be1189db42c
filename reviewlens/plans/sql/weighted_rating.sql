-- Length-weighted mean stars per business over every review row.
SELECT business_id,
       coalesce(sum(CASE WHEN stars IS NOT NULL AND NOT isnan(stars) THEN stars * w END), 0) / sum(w) AS weighted_rating
FROM (SELECT business_id, stars, CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS w FROM reviews) r
WHERE business_id IS NOT NULL
GROUP BY business_id
