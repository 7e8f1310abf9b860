SELECT city_name, count(*) AS count,
    nullif(corr(wind_speed_10m, pm2_5), 'NaN') AS wind_pm25_correlation,
    nullif(corr(wind_speed_10m, pm10), 'NaN') AS wind_pm10_correlation,
    nullif(corr(temperature_2m, pm2_5), 'NaN') AS temp_pm25_corr,
    nullif(corr(temperature_2m, ozone), 'NaN') AS temp_ozone_corr,
    nullif(corr(relative_humidity_2m, pm2_5), 'NaN') AS humidity_pm25_corr,
    nullif(corr(relative_humidity_2m, ozone), 'NaN') AS humidity_ozone_corr
FROM silver_history
GROUP BY city_name
