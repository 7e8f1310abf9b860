SELECT city_name, metric, count(value) AS count, count(*) - count(value) AS null_count,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
    max(run_at) AS last_run_at
FROM $metric_values
GROUP BY ALL
