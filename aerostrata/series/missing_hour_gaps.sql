WITH times AS (
    SELECT city_name, time, count(pm2_5) > 0 AS covered,
        row_number() OVER (PARTITION BY city_name ORDER BY time) AS number
    FROM silver_history
    GROUP BY city_name, time
)
SELECT city_name, time AS last_before, lead(time) OVER series AS next_after,
    date_sub('hour', time, next_after) - 1 AS missing_hours,
    lead(number) OVER series - number - 1 AS null_hours
FROM times
WHERE covered
WINDOW series AS (PARTITION BY city_name ORDER BY time)
QUALIFY missing_hours >= 1
