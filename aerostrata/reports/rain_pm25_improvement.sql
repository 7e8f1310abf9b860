SELECT city_name,
    count(*) FILTER (precipitation <= 0) AS dry_count,
    count(*) FILTER (precipitation > 0) AS wet_count,
    avg(pm2_5) FILTER (precipitation <= 0) AS dry_pm2_5,
    avg(pm2_5) FILTER (precipitation > 0) AS wet_pm2_5,
    (dry_pm2_5 - wet_pm2_5) / nullif(dry_pm2_5, 0) * 100 AS pm25_improvement
FROM silver_history
GROUP BY city_name
HAVING dry_count > 0 AND wet_count > 0
