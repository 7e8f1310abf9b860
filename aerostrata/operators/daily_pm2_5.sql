-- Mean PM2.5 per city and day, counting every hour once.
SELECT city_name, time::DATE AS day, avg(pm2_5) AS avg_pm2_5, count(*) AS hours
FROM $pm2_5_hours
GROUP BY ALL
