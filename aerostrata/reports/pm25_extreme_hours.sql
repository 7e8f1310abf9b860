WITH hours AS (
    SELECT city_name, hour, avg(pm2_5) AS avg_pm2_5 FROM $labelled_history GROUP BY ALL
)
SELECT city_name, 'peak' AS kind, hour, avg_pm2_5
FROM hours
QUALIFY max(avg_pm2_5) OVER (PARTITION BY city_name) - avg_pm2_5 <= 1e-9
UNION ALL
SELECT city_name, 'lowest', hour, avg_pm2_5
FROM hours
QUALIFY avg_pm2_5 - min(avg_pm2_5) OVER (PARTITION BY city_name) <= 1e-9
