-- The time texts in bronze that are real, with the timestamps they stand for.
SELECT time, try_strptime(time, '%Y-%m-%dT%H:%M') AS typed_time
FROM (SELECT time FROM weather_hours UNION SELECT time FROM air_quality_hours)
WHERE strftime(typed_time, '%Y-%m-%dT%H:%M') = time
