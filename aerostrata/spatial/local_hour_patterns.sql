SELECT isodow(local_time) > 5 AS weekend, hour(local_time)::INTEGER AS local_hour,
    count(*) AS hours, count(DISTINCT city_name) AS cities, avg(pm2_5) AS avg_pm2_5,
    avg(nitrogen_dioxide) AS avg_nitrogen_dioxide, avg(ozone) AS avg_ozone,
    avg(temperature_2m) AS avg_temperature_2m
FROM (
    SELECT *, time + to_hours(floor(longitude / 15 + 0.5)::INTEGER) AS local_time
    FROM $city_hours JOIN cities USING (city_name)
)
GROUP BY ALL
