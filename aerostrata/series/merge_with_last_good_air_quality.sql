WITH air AS (
    SELECT city_name, time, run_at AS air_run_at,
        max(COLUMNS(* EXCLUDE (ds, run_at, city_name, time)))
    FROM air_quality_hours
    WHERE coalesce(pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone) IS NOT NULL
    GROUP BY city_name, time, run_at
), chosen AS (
    SELECT *
    FROM (SELECT DISTINCT city_name, time, run_at FROM weather_hours)
    JOIN air USING (city_name, time)
    WHERE air_run_at BETWEEN run_at - INTERVAL 24 HOUR AND run_at
    QUALIFY air_run_at = max(air_run_at) OVER (PARTITION BY city_name, time, run_at)
)
SELECT * EXCLUDE (typed_time) REPLACE (typed_time AS time)
FROM weather_hours JOIN $valid_times USING (time) LEFT JOIN chosen USING (city_name, time, run_at)
