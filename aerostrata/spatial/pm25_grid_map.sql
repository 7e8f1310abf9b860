WITH near AS (
    SELECT city_name, lat_index::INTEGER AS lat_index, lon_index::INTEGER AS lon_index,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(lat_index / 4 - latitude) / 2), 2) + cos(radians(latitude))
            * cos(radians(lat_index / 4)) * pow(sin(radians(lon_index / 4 - longitude) / 2), 2)
        ))) AS km
    FROM cities JOIN range(-360, 361) AS lats(lat_index) ON abs(lat_index / 4 - latitude) < 1,
        range(-720, 720) AS lons(lon_index)
    WHERE km <= 30
)
SELECT day, lat_index, lon_index, count(*) AS cities,
    sum(avg_pm2_5 / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS pm2_5
FROM $daily_pm2_5 JOIN near USING (city_name)
GROUP BY ALL
