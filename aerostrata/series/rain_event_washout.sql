WITH marked AS (
    SELECT *,
        time > lag(time) OVER (PARTITION BY city_name ORDER BY time) + INTERVAL 1 HOUR AS opens
    FROM $city_hours
    WHERE precipitation > 0
), spells AS (
    SELECT city_name, min(time) AS start_time, max(time) AS end_time, count(*) AS hours,
        sum(precipitation) AS total_precipitation
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_name ORDER BY time) AS spell
        FROM marked
    )
    GROUP BY city_name, spell
)
SELECT *, (pm2_5_before - pm2_5_after) / if(abs(pm2_5_before) > 1e-9, pm2_5_before, NULL) * 100
    AS pm25_improvement
FROM (
    SELECT spells.*,
        avg(pm2_5) FILTER (time >= start_time - INTERVAL 3 HOUR AND time < start_time)
            AS pm2_5_before,
        avg(pm2_5) FILTER (time > end_time AND time <= end_time + INTERVAL 3 HOUR) AS pm2_5_after
    FROM spells LEFT JOIN $pm2_5_hours USING (city_name)
    GROUP BY ALL
)
