SELECT ds, run_at, count(*) AS cities, count(weather_at) AS with_weather,
    count(air_at) AS with_air_quality,
    count(*) FILTER (weather_at IS NOT NULL AND air_at IS NOT NULL) AS with_both,
    with_both = cities AS ready,
    CASE WHEN ready THEN greatest(max(weather_at), max(air_at)) END AS ready_at
FROM (
    SELECT ds, run_at, city_name,
        min(received_at) FILTER (status = 200 AND feed = 'weather_data') AS weather_at,
        min(received_at) FILTER (status = 200 AND feed = 'air_quality_data') AS air_at
    FROM feed_responses
    WHERE feed IN ('weather_data', 'air_quality_data')
    GROUP BY ALL
)
GROUP BY ds, run_at
