WITH marked AS (
    SELECT *,
        time > lag(time) OVER (PARTITION BY city_name ORDER BY time) + INTERVAL 1 HOUR AS opens
    FROM $city_hours
    WHERE pm2_5 > 25
)
SELECT city_name, min(time) AS start_time, max(time) AS end_time, count(*) AS hours,
    max(pm2_5) AS peak_pm2_5, first(time ORDER BY pm2_5 DESC, time) AS peak_time,
    avg(pm2_5) AS avg_pm2_5, avg(wind_speed_10m) AS avg_wind_speed
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_name ORDER BY time) AS spell
    FROM marked
)
GROUP BY city_name, spell
HAVING count(*) >= 3
