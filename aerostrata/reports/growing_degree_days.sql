SELECT *, coalesce(sum(degree_days) OVER (PARTITION BY city_name, year(day) ORDER BY day), 0)
    AS cumulative_degree_days
FROM (
    SELECT city_name, time::DATE AS day, count(*) AS hours,
        count(*) FILTER (temperature_2m < 0) AS frost_hours,
        CASE WHEN count(*) >= 18
            THEN greatest((min(temperature_2m) + max(temperature_2m)) / 2 - 10, 0)
        END AS degree_days
    FROM $city_hours
    WHERE temperature_2m IS NOT NULL
    GROUP BY ALL
)
