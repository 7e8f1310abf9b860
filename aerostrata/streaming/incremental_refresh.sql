SELECT ds, bucket::INTEGER AS hour, avg_pm2_5, avg_temperature AS avg_temperature_2m,
    avg_wind_speed AS avg_wind_speed_10m, avg_humidity AS avg_relative_humidity_2m, count
FROM $landing_to_gold
WHERE report = 'hourly_patterns'
