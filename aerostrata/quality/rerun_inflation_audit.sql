WITH stored AS (
    SELECT ds, count(*) AS row_count, count(DISTINCT run_at) AS runs, avg(pm2_5) AS avg_pm2_5_all
    FROM silver_history
    GROUP BY ds
), keys AS (
    SELECT ds, count(*) AS variants, max(pm2_5) AS pm2_5,
        run_at = max(run_at) OVER (PARTITION BY ds, city_name, time) AS latest
    FROM (SELECT DISTINCT * FROM silver_history)
    GROUP BY ds, run_at, city_name, time
)
SELECT ds, row_count, runs, sum(variants)::BIGINT AS distinct_rows,
    count(*) FILTER (latest) AS city_hours, count(*) FILTER (variants > 1) AS conflicting_keys,
    row_count / city_hours AS inflation, avg_pm2_5_all, avg(pm2_5) FILTER (latest) AS avg_pm2_5_once
FROM stored JOIN keys USING (ds)
GROUP BY ds, row_count, runs, avg_pm2_5_all
