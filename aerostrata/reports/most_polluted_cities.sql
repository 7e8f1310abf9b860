WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY day ORDER BY round(avg_pm2_5, 6) DESC, city_name
    )::INTEGER AS rank
    FROM $daily_pm2_5
    WHERE hours >= 18
)
SELECT day, rank, city_name, avg_pm2_5, hours, previous_rank
FROM ranked
LEFT JOIN (SELECT day + 1 AS day, city_name, rank AS previous_rank FROM ranked)
    USING (day, city_name)
WHERE rank <= 10
