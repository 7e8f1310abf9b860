SELECT ds, run_at, unnest(hourly ->> '$.time[*]') AS time,
    unnest((hourly -> 'temperature_2m')::DOUBLE[]) AS temperature_2m,
    unnest((hourly -> 'relative_humidity_2m')::BIGINT[]) AS relative_humidity_2m,
    unnest((hourly -> 'precipitation')::DOUBLE[]) AS precipitation,
    unnest((hourly -> 'wind_speed_10m')::DOUBLE[]) AS wind_speed_10m,
    unnest((hourly -> 'wind_direction_10m')::BIGINT[]) AS wind_direction_10m,
    city_name
FROM $run_documents
WHERE feed = 'weather_data'
