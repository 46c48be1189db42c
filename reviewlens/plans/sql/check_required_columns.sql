-- Presence of the three columns the ranking needs.
SELECT r.column_name, EXISTS (SELECT 1 FROM information_schema.columns c WHERE c.table_name = 'businesses' AND c.column_name = r.column_name) AS present
FROM (VALUES ('categories'), ('review_count'), ('stars')) r(column_name)
