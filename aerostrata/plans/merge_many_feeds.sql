SELECT * EXCLUDE (typed_time) REPLACE (typed_time AS time)
FROM weather_hours
JOIN air_quality_hours USING (ds, run_at, city_name, time)
JOIN (SELECT * RENAME (precipitation AS precipitation_right) FROM soil_hours)
    USING (ds, run_at, city_name, time)
JOIN $valid_times USING (time)
