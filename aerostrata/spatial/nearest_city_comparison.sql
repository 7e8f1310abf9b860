WITH nearest AS (
    SELECT city_name, row_number() OVER (
        PARTITION BY city_name ORDER BY round(distance_km, 6), neighbour
    )::INTEGER AS rank, neighbour, distance_km
    FROM $city_distances
    WHERE distance_km <= 50 AND neighbour <> city_name
    QUALIFY rank <= 3
)
SELECT nearest.*, count(other.time) AS shared_hours,
    avg(own.pm2_5 - other.pm2_5) AS mean_difference,
    avg(abs(own.pm2_5 - other.pm2_5)) AS mean_abs_difference
FROM nearest
LEFT JOIN $pm2_5_hours AS own ON own.city_name = nearest.city_name
LEFT JOIN $pm2_5_hours AS other ON other.city_name = neighbour AND other.time = own.time
GROUP BY ALL
