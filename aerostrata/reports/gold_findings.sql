WITH hours AS (
    SELECT ds, hour, max(avg(pm2_5)) OVER (PARTITION BY ds) - avg(pm2_5) <= 1e-9 AS peak,
        avg(pm2_5) - min(avg(pm2_5)) OVER (PARTITION BY ds) <= 1e-9 AS lowest
    FROM $labelled_history
    GROUP BY ds, hour
), extremes AS (
    SELECT ds, coalesce(list(hour ORDER BY hour) FILTER (peak), []) AS peak_hours,
        coalesce(list(hour ORDER BY hour) FILTER (lowest), []) AS lowest_hours
    FROM hours
    GROUP BY ds
), figures AS (
    SELECT ds,
        avg(pm2_5) FILTER (precipitation <= 0) AS dry_pm2_5,
        avg(pm2_5) FILTER (precipitation > 0) AS wet_pm2_5,
        (dry_pm2_5 - wet_pm2_5) / nullif(dry_pm2_5, 0) * 100 AS pm25_improvement,
        nullif(corr(wind_speed_10m, pm2_5), 'NaN') AS wind_pm25_correlation,
        nullif(corr(wind_speed_10m, pm10), 'NaN') AS wind_pm10_correlation,
        nullif(corr(temperature_2m, pm2_5), 'NaN') AS temp_pm25_corr,
        nullif(corr(temperature_2m, ozone), 'NaN') AS temp_ozone_corr,
        nullif(corr(relative_humidity_2m, pm2_5), 'NaN') AS humidity_pm25_corr,
        nullif(corr(relative_humidity_2m, ozone), 'NaN') AS humidity_ozone_corr
    FROM silver_history
    GROUP BY ds
)
SELECT * FROM figures JOIN extremes USING (ds)
