SELECT city_name, day, min(run_at) FILTER (peak > 50) AS raised_at,
    count(*) FILTER (peak > 50) AS warning_runs, max(peak) AS worst_pm2_5,
    max(run_at) AS latest_run_at, arg_max(peak, run_at) AS latest_pm2_5, latest_pm2_5 > 50 AS active
FROM (
    SELECT city_name, time::DATE AS day, run_at, max(pm2_5) AS peak
    FROM silver_history
    WHERE pm2_5 IS NOT NULL
    GROUP BY ALL
)
GROUP BY city_name, day
HAVING max(peak) > 50
