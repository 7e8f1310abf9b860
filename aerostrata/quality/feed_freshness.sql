WITH runs AS (
    SELECT city_name, feed, run_at, bool_or(status IS NOT DISTINCT FROM 200) AS good
    FROM feed_responses
    GROUP BY ALL
), timed AS (
    SELECT *,
        lag(run_at) OVER (PARTITION BY city_name, feed, good ORDER BY run_at) AS previous,
        max(run_at) FILTER (good) OVER (PARTITION BY city_name, feed) AS last_good
    FROM runs
)
SELECT city_name, feed,
    count(*) FILTER (good) AS good_runs,
    count(*) FILTER (NOT good) AS failed_runs,
    max(last_good) AS last_good_run,
    date_sub('hour', max(last_good), (SELECT max(run_at) FROM runs)) AS age_hours,
    max(date_sub('hour', previous, run_at)) FILTER (good) AS longest_wait_hours,
    count(*) FILTER (NOT good AND coalesce(run_at > last_good, true)) AS failed_since
FROM (SELECT city_name, feed FROM cities, feeds)
LEFT JOIN timed USING (city_name, feed)
GROUP BY city_name, feed
