-- The findings of a date, taking the whole history as one date.
WITH pooled AS (SELECT * REPLACE (0 AS ds) FROM silver_history)
SELECT * EXCLUDE (ds)
FROM (SELECT 0 AS ds)
LEFT JOIN (WITH silver_history AS (FROM pooled) FROM $gold_findings) USING (ds)
