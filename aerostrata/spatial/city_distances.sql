-- The great-circle distance between all cities, by brute force.
SELECT a.city_name, b.city_name AS neighbour,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
        * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_km
FROM cities AS a, cities AS b
