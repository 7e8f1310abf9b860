SELECT coalesce(wetness, 'all') AS rain, coalesce(wind, 'all') AS wind_category,
    coalesce(warmth, 'all') AS temp_category,
    avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10, avg(ozone) AS avg_ozone, count(*) AS count
FROM (
    SELECT *, wind_category AS wind, temp_category AS warmth,
        CASE has_precipitation WHEN true THEN 'wet' WHEN false THEN 'dry' ELSE 'unknown' END
            AS wetness
    FROM $labelled_history
)
GROUP BY CUBE (wetness, wind, warmth)
