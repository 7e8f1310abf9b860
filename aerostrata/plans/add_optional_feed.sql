WITH stored AS (
    SELECT * FROM silver_history
    UNION ALL BY NAME
    SELECT * FROM $silver_merge ANTI JOIN silver_history USING (ds, run_at)
), soil AS (
    SELECT ds, run_at, city_name, time AS written_time, max(soil_temperature) AS soil_temperature,
        max(soil_moisture) AS soil_moisture, max(precipitation) AS precipitation_right
    FROM soil_hours
    GROUP BY ALL
)
SELECT * EXCLUDE (written_time)
FROM (
    SELECT *, if(time = date_trunc('minute', time), strftime(time, '%Y-%m-%dT%H:%M'), NULL) AS written_time
    FROM stored
)
LEFT JOIN soil USING (ds, run_at, city_name, written_time)
