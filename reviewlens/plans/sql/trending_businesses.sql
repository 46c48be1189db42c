-- Events of the latest 90 days against the 90 days before, per business of the businesses table.
WITH t AS (SELECT business_id, CAST(trim(p) AS TIMESTAMP) AS t FROM (SELECT business_id, unnest(string_split(date, ',')) AS p FROM checkins) q WHERE trim(p) <> ''),
e AS (SELECT business_id, CAST(date AS TIMESTAMP) AS t, 'r' AS kind FROM reviews UNION ALL SELECT business_id, CAST(date AS TIMESTAMP), 't' FROM tips UNION ALL SELECT business_id, t, 'c' FROM t),
x AS (SELECT *, max(t) OVER () AS newest FROM e WHERE business_id IS NOT NULL AND t IS NOT NULL),
w AS (SELECT business_id, kind, t > newest - INTERVAL 90 DAY AS recent FROM x WHERE t > newest - INTERVAL 180 DAY),
g AS (SELECT business_id, count(*) FILTER (WHERE recent AND kind = 'r') AS recent_reviews, count(*) FILTER (WHERE recent AND kind = 't') AS recent_tips, count(*) FILTER (WHERE recent AND kind = 'c') AS recent_checkins, count(*) FILTER (WHERE NOT recent) AS earlier_events FROM w GROUP BY business_id),
b AS (SELECT business_id, name FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT row_number() OVER (ORDER BY recent_reviews + recent_tips + recent_checkins - earlier_events DESC, recent_reviews + recent_tips + recent_checkins DESC, business_id) AS rank, b.business_id, name, recent_reviews, recent_tips, recent_checkins, earlier_events, recent_reviews + recent_tips + recent_checkins - earlier_events AS growth FROM b JOIN g USING (business_id)
