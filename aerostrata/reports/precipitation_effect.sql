SELECT has_precipitation, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10, avg(ozone) AS avg_ozone,
    avg(carbon_monoxide) AS avg_carbon_monoxide, count(*) AS count,
    row_number() OVER (ORDER BY has_precipitation NULLS FIRST)::INTEGER AS position
FROM $labelled_history
GROUP BY has_precipitation
