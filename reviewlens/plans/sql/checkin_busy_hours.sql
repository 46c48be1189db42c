-- Check-ins per business, weekday and hour, with their share and place within the business.
WITH t AS (SELECT business_id, CAST(trim(p) AS TIMESTAMP) AS t FROM (SELECT business_id, unnest(string_split(date, ',')) AS p FROM checkins) q WHERE trim(p) <> ''),
g AS (SELECT business_id, CAST(isodow(t) AS BIGINT) AS weekday, CAST(hour(t) AS BIGINT) AS hour, count(*) AS n_checkins FROM t GROUP BY ALL)
SELECT *, n_checkins / sum(n_checkins) OVER (PARTITION BY business_id) AS share, row_number() OVER (PARTITION BY business_id ORDER BY n_checkins DESC, weekday, hour) AS busy_rank FROM g
