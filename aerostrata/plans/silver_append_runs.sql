SELECT ds, run_at, count(*) AS row_count, count(DISTINCT city_name) AS cities,
    min(time) AS first_time, max(time) AS last_time, avg(pm2_5) AS avg_pm2_5,
    avg(temperature_2m) AS avg_temperature_2m, appended
FROM (
    SELECT *, false AS appended FROM silver_history
    UNION ALL BY NAME
    SELECT *, true AS appended FROM $silver_merge ANTI JOIN silver_history USING (ds, run_at)
)
GROUP BY ALL
