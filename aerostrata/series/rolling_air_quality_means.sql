SELECT city_name, time,
    CASE WHEN count(pm2_5) OVER last_24 >= 18 THEN avg(pm2_5) OVER last_24 END AS pm2_5_24h,
    CASE WHEN count(pm10) OVER last_24 >= 18 THEN avg(pm10) OVER last_24 END AS pm10_24h,
    CASE WHEN count(ozone) OVER last_8 >= 6 THEN avg(ozone) OVER last_8 END AS ozone_8h,
    count(pm2_5) OVER last_24 AS pm2_5_hours
FROM $city_hours
WINDOW last_24 AS (PARTITION BY city_name ORDER BY time RANGE INTERVAL '23:59:59.999999' PRECEDING),
    last_8 AS (PARTITION BY city_name ORDER BY time RANGE INTERVAL '07:59:59.999999' PRECEDING)
