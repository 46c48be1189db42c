-- Business ids exported in several records, first and last positions, and whether the name changed.
WITH r AS (SELECT business_id, name, line_no,
                  row_number() OVER (PARTITION BY business_id ORDER BY line_no) AS up,
                  row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS down,
                  count(*) OVER (PARTITION BY business_id) AS n FROM businesses)
SELECT f.business_id, f.n AS n_records, f.line_no AS first_line_no, l.line_no AS last_line_no, (l.name IS DISTINCT FROM f.name) AS name_changed
FROM r f JOIN r l ON f.business_id = l.business_id AND f.up = 1 AND l.down = 1
WHERE f.n >= 2
