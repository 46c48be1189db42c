-- Every review row with its rating weight.
SELECT *, CAST(CASE WHEN text IS NULL OR length(text) = 0 THEN 1 ELSE length(text) END AS BIGINT) AS weight FROM reviews
