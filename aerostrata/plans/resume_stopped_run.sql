SELECT ds, precipitation > 0 AS has_precipitation, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10,
    avg(ozone) AS avg_ozone, avg(carbon_monoxide) AS avg_carbon_monoxide, count(*) AS count
FROM $silver_merge
GROUP BY ALL
