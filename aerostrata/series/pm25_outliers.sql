SELECT *, median(abs(pm2_5 - median_pm2_5)) OVER city AS mad,
    (pm2_5 - median_pm2_5) / nullif(mad, 0) AS score
FROM (SELECT *, median(pm2_5) OVER (PARTITION BY city_name) AS median_pm2_5 FROM $pm2_5_hours)
WINDOW city AS (PARTITION BY city_name)
QUALIFY count(*) OVER city >= 24 AND round(abs(score), 6) > 6
