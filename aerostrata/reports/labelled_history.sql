-- Silver with the buckets of the four reports.
SELECT *, precipitation > 0 AS has_precipitation,
    CASE
        WHEN wind_speed_10m <= 3 THEN 'Light (0-3 km/h)'
        WHEN wind_speed_10m <= 7 THEN 'Gentle (3-7 km/h)'
        WHEN wind_speed_10m <= 12 THEN 'Moderate (7-12 km/h)'
        ELSE 'Strong (>12 km/h)'
    END AS wind_category,
    CASE
        WHEN temperature_2m < 0 THEN 'Below 0°C'
        WHEN temperature_2m < 10 THEN '0-10°C'
        WHEN temperature_2m < 20 THEN '10-20°C'
        WHEN temperature_2m < 30 THEN '20-30°C'
        ELSE 'Above 30°C'
    END AS temp_category,
    hour(time)::INTEGER AS hour
FROM silver_history
