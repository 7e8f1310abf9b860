SELECT ds, wind_category,
    count(*) FILTER (NOT restated) AS old_count, count(*) FILTER (restated) AS new_count,
    avg(pm2_5) FILTER (NOT restated) AS old_avg_pm2_5,
    avg(pm2_5) FILTER (restated) AS new_avg_pm2_5,
    new_avg_pm2_5 - old_avg_pm2_5 AS avg_pm2_5_change
FROM (
    SELECT ds, wind_category, pm2_5, false AS restated FROM $labelled_history
    UNION ALL
    SELECT ds, if(wind_speed_10m IS NULL, 'Unknown', wind_category), pm2_5, true
    FROM $labelled_history
    QUALIFY run_at = max(run_at) OVER (PARTITION BY ds, city_name)
)
GROUP BY ds, wind_category
