WITH marked AS (
    SELECT *, row_number() OVER runs = 1 OR value IS DISTINCT FROM lag(value) OVER runs AS opens
    FROM (
        SELECT city_name, time, run_at, max(temperature_2m) AS value
        FROM silver_history
        GROUP BY ALL
    )
    WINDOW runs AS (PARTITION BY city_name, time ORDER BY run_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_name, time ORDER BY run_at) AS number
    FROM marked
)
SELECT city_name, time, number::INTEGER AS version, value AS temperature_2m,
    min(run_at) AS valid_from,
    lead(min(run_at)) OVER (PARTITION BY city_name, time ORDER BY number) AS valid_to,
    count(*) AS runs
FROM numbered
GROUP BY city_name, time, number, value
