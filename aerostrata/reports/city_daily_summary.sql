SELECT city_name, time::DATE AS day, count(*) AS hours,
    count(*) FILTER (precipitation > 0) AS wet_hours, min(temperature_2m) AS min_temperature,
    avg(temperature_2m) AS avg_temperature, max(temperature_2m) AS max_temperature,
    sum(precipitation) AS total_precipitation, max(wind_speed_10m) AS max_wind_speed,
    avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10, max(ozone) AS max_ozone,
    first(time ORDER BY pm2_5 DESC, time) FILTER (pm2_5 IS NOT NULL) AS peak_pm2_5_time
FROM $city_hours
GROUP BY ALL
