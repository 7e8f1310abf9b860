SELECT (SELECT max(ds) - 4 + TIME '06:00' FROM silver_history) AS as_of, * EXCLUDE (runs)
FROM $forecast_revision_history
WHERE valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
