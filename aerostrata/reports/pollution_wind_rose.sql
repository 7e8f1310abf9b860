SELECT city_name,
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][
        floor((wind_direction_10m + 22.5) / 45)::INTEGER % 8 + 1
    ] AS sector,
    count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share,
    avg(wind_speed_10m) AS avg_wind_speed, avg(pm2_5) AS avg_pm2_5,
    avg(nitrogen_dioxide) AS avg_nitrogen_dioxide
FROM $city_hours
WHERE wind_direction_10m BETWEEN 0 AND 360
GROUP BY city_name, sector
