SELECT response_id, unnest(range(json_array_length(hourly, 'time')::BIGINT))::INTEGER AS position,
    ds, run_at, city_name, unnest(hourly ->> '$.time[*]') AS time,
    unnest((hourly -> 'pm10')::DOUBLE[]) AS pm10,
    unnest((hourly -> 'pm2_5')::DOUBLE[]) AS pm2_5,
    unnest((hourly -> 'carbon_monoxide')::DOUBLE[]) AS carbon_monoxide,
    unnest((hourly -> 'nitrogen_dioxide')::DOUBLE[]) AS nitrogen_dioxide,
    unnest((hourly -> 'ozone')::DOUBLE[]) AS ozone
FROM $sound_responses
WHERE feed = 'air_quality_data'
