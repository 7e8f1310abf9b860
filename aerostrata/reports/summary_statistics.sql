SELECT metric, n AS count, null_count, mean, std, sorted[1] AS min,
    sorted[floor((n - 1) * 0.25 + 0.5)::BIGINT + 1] AS p25,
    sorted[floor((n - 1) * 0.50 + 0.5)::BIGINT + 1] AS p50,
    sorted[floor((n - 1) * 0.75 + 0.5)::BIGINT + 1] AS p75,
    sorted[n] AS max
FROM (
    SELECT metric, count(value) AS n, count(ds) - n AS null_count, avg(value) AS mean,
        stddev_samp(value) AS std, list(value ORDER BY value NULLS LAST) AS sorted
    FROM $metric_names LEFT JOIN $metric_values USING (metric)
    GROUP BY metric
)
