WITH landed_runs AS (
    SELECT ds, run_at FROM feed_responses
), rawer_runs AS (
    SELECT ds, run_at FROM weather_hours
    UNION SELECT ds, run_at FROM air_quality_hours
    UNION SELECT * FROM landed_runs
), rebuilt AS (
    SELECT *, 'landing' AS source FROM $landed_pairs
    UNION ALL BY NAME
    SELECT *, 'bronze' AS source FROM $silver_merge ANTI JOIN landed_runs USING (ds, run_at)
    UNION ALL BY NAME
    SELECT *, 'silver' AS source FROM main.silver_history ANTI JOIN rawer_runs USING (ds, run_at)
), counts AS (
    SELECT ds,
        count(*) FILTER (source = 'landing') AS rows_from_landing,
        count(*) FILTER (source = 'bronze') AS rows_from_bronze,
        count(*) FILTER (source = 'silver') AS rows_from_silver
    FROM rebuilt
    GROUP BY ds
)
SELECT *
FROM counts
JOIN (WITH silver_history AS (FROM rebuilt) SELECT * FROM $gold_findings) USING (ds)
