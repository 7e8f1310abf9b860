WITH errors AS (
    SELECT *, forecast - first_value(forecast) OVER newest_first AS error
    FROM (
        SELECT indicator, city_name, time, run_at, max(value) AS forecast
        FROM silver_history
        UNPIVOT INCLUDE NULLS (
            value FOR indicator IN (temperature_2m, wind_speed_10m, pm2_5, ozone)
        )
        GROUP BY ALL
    )
    WINDOW newest_first AS (PARTITION BY indicator, city_name, time ORDER BY run_at DESC)
    QUALIFY row_number() OVER newest_first > 1
)
SELECT indicator, date_sub('day', run_at, time)::INTEGER AS lead_days, count(*) AS pairs,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
WHERE run_at <= time AND error IS NOT NULL
GROUP BY ALL
