SELECT wind_category, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10, avg(ozone) AS avg_ozone,
    avg(wind_speed_10m) AS avg_wind_speed, count(*) AS count,
    row_number() OVER (ORDER BY avg(wind_speed_10m) NULLS FIRST)::INTEGER AS position
FROM $labelled_history
GROUP BY wind_category
