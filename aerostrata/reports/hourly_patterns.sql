SELECT hour, avg(pm2_5) AS avg_pm2_5, avg(temperature_2m) AS avg_temperature_2m,
    avg(wind_speed_10m) AS avg_wind_speed_10m,
    avg(relative_humidity_2m) AS avg_relative_humidity_2m, count(*) AS count
FROM $labelled_history
GROUP BY hour
