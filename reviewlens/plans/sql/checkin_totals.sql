-- Records, total check-ins and first and last check-in time per business id of the check-ins.
WITH a AS (SELECT business_id, count(*) AS n_records, sum(CASE WHEN date IS NULL THEN NULL ELSE CAST(len(string_split(date, ',')) AS BIGINT) END) AS checkin_total FROM checkins GROUP BY business_id),
p AS (SELECT business_id, trim(unnest(string_split(date, ','))) AS piece FROM checkins WHERE date IS NOT NULL),
t AS (SELECT business_id, min(CAST(piece AS TIMESTAMP)) AS first_checkin, max(CAST(piece AS TIMESTAMP)) AS last_checkin FROM p WHERE piece <> '' GROUP BY business_id)
SELECT a.business_id, a.n_records, CAST(a.checkin_total AS BIGINT) AS checkin_total, t.first_checkin, t.last_checkin FROM a LEFT JOIN t USING (business_id)
