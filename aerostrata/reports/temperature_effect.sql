SELECT temp_category, avg(pm2_5) AS avg_pm2_5, avg(ozone) AS avg_ozone,
    avg(temperature_2m) AS avg_temperature, count(*) AS count,
    row_number() OVER (ORDER BY avg(temperature_2m) NULLS FIRST)::INTEGER AS position
FROM $labelled_history
GROUP BY temp_category
