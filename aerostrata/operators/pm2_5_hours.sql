-- The city-hours whose latest run has PM2.5.
SELECT city_name, time, pm2_5 FROM $city_hours WHERE pm2_5 IS NOT NULL
