-- Pieces of each check-in record's date list when split at every comma.
SELECT business_id, CASE WHEN date IS NULL THEN NULL ELSE CAST(len(string_split(date, ',')) AS BIGINT) END AS checkin_count FROM checkins
