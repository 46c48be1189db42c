-- Tips with their date parsed as a zone-less time stamp.
SELECT business_id, text, CAST(date AS TIMESTAMP) AS date FROM tips
