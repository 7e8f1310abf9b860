WITH RECURSIVE polluted AS (
    SELECT *, row_number() OVER (ORDER BY day, city_name) AS id
    FROM $daily_pm2_5 SEMI JOIN cities USING (city_name)
    WHERE round(avg_pm2_5, 6) > 15
), links AS (
    SELECT a.id, b.id AS other
    FROM polluted AS a
    JOIN $city_distances AS near ON near.city_name = a.city_name AND distance_km <= 30
    JOIN polluted AS b ON b.city_name = neighbour AND abs(a.day - b.day) <= 1
), reached(origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
)
SELECT member.city_name, member.day, member.avg_pm2_5, earliest.day AS origin_day,
    earliest.city_name AS origin_city, count(*) OVER (PARTITION BY origin) AS event_size
FROM polluted AS member
JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
JOIN polluted AS earliest ON earliest.id = origin
