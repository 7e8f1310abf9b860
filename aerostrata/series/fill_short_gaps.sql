WITH known AS (
    SELECT *, epoch_us(lead(time) OVER series) - epoch_us(time) AS span,
        lead(pm2_5) OVER series AS next_value
    FROM $pm2_5_hours
    WINDOW series AS (PARTITION BY city_name ORDER BY time)
)
SELECT city_name, time, pm2_5, false AS filled FROM known
UNION ALL
SELECT city_name, time + to_hours(step), pm2_5 + (next_value - pm2_5) * step * 3600e6 / span, true
FROM known JOIN range(1, 7) AS steps(step) ON step * 3600e6 < span
WHERE span <= 7 * 3600e6
