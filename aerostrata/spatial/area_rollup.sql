SELECT date_trunc('week', time)::DATE AS week, level,
    (floor(latitude / size) * size)::INTEGER AS cell_lat,
    (floor(longitude / size) * size)::INTEGER AS cell_lon,
    count(DISTINCT city_name) AS cities, count(*) AS hours,
    count(*) FILTER (pm2_5 > 25) AS polluted_hours, avg(pm2_5) AS avg_pm2_5,
    avg(temperature_2m) AS avg_temperature_2m
FROM $city_hours JOIN cities USING (city_name),
    (VALUES ('degree', 1), ('ten_degrees', 10), ('all', NULL)) AS levels(level, size)
GROUP BY ALL
