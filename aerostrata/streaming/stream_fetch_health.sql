SELECT feed, date_trunc('hour', received_at) - to_hours(back) AS window_start,
    count(*) AS responses,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (status IS NULL) AS timeouts, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (received_at > run_at + INTERVAL 1 HOUR) AS late,
    failures / responses AS failure_rate
FROM (SELECT DISTINCT * EXCLUDE (body) FROM feed_responses), range(3) AS hours(back)
GROUP BY feed, window_start
