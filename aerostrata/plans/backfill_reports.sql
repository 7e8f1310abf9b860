WITH backfilled AS (
    SELECT * FROM silver_history ANTI JOIN weather_hours USING (ds, run_at)
    UNION ALL BY NAME
    SELECT * FROM $silver_merge
)
SELECT ds, bucket AS wind_category, avg_pm2_5, avg_pm10, avg_ozone, avg_wind_speed, count,
    coalesce(ds BETWEEN first_date AND last_date, false) AS recomputed
FROM (WITH silver_history AS (FROM backfilled) FROM $gold_reports),
    (SELECT min(ds) AS first_date, max(ds) AS last_date FROM weather_hours)
WHERE report = 'wind'
