WITH lags AS (SELECT unnest(range(25))::INTEGER AS lag_hours),
pairs AS (
    SELECT lag_hours, earlier.wind_speed_10m, earlier.precipitation, later.pm2_5
    FROM lags
    LEFT JOIN $city_hours AS earlier ON true
    LEFT JOIN $city_hours AS later
        ON later.city_name = earlier.city_name AND later.time = earlier.time + to_hours(lag_hours)
)
SELECT driver, lag_hours, count(value + pm2_5) AS pairs,
    nullif(corr(value, pm2_5), 'NaN') AS correlation
FROM pairs UNPIVOT INCLUDE NULLS (value FOR driver IN (wind_speed_10m, precipitation))
GROUP BY ALL
