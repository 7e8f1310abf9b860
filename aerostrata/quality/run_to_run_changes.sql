WITH contents AS (
    SELECT city_name, run_at, time,
        list_sort(list(DISTINCT [pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone]))
            AS content,
        dense_rank() OVER (PARTITION BY city_name ORDER BY run_at) AS number
    FROM air_quality_hours
    WHERE time IS NOT NULL
    GROUP BY city_name, run_at, time
), runs AS (
    SELECT *, lag(run_at) OVER (PARTITION BY city_name ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT city_name, run_at, number FROM contents)
)
SELECT city_name, run_at, previous_run_at,
    count(*) FILTER (earlier IS NULL) AS added, count(*) FILTER (content IS NULL) AS dropped,
    count(*) FILTER (content::VARCHAR <> earlier::VARCHAR) AS revised,
    count(*) FILTER (content::VARCHAR = earlier::VARCHAR) AS unchanged
FROM (SELECT city_name, number, time, content FROM contents)
FULL JOIN (SELECT city_name, number + 1 AS number, time, content AS earlier FROM contents)
    USING (city_name, number, time)
JOIN runs USING (city_name, number)
GROUP BY ALL
