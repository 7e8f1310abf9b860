SELECT ds, report, bucket, avg(pm2_5) AS avg_pm2_5,
    avg(pm10) FILTER (report IN ('precipitation', 'wind')) AS avg_pm10,
    avg(ozone) FILTER (report <> 'hourly_patterns') AS avg_ozone,
    avg(carbon_monoxide) FILTER (report = 'precipitation') AS avg_carbon_monoxide,
    avg(wind_speed_10m) FILTER (report IN ('wind', 'hourly_patterns')) AS avg_wind_speed,
    avg(temperature_2m) FILTER (report IN ('hourly_patterns', 'humidity_df')) AS avg_temperature,
    avg(relative_humidity_2m) FILTER (report = 'hourly_patterns') AS avg_humidity,
    count(*) AS count
FROM (
    SELECT *, unnest(['precipitation', 'wind', 'hourly_patterns', 'humidity_df']) AS report,
        unnest([has_precipitation::VARCHAR, wind_category, hour::VARCHAR, temp_category]) AS bucket
    FROM $labelled_history
)
GROUP BY ALL
