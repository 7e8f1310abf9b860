WITH complete AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line
    FROM (SELECT * EXCLUDE (ds, run_at, city_name, time, wind_direction_10m) FROM silver_history)
    WHERE COLUMNS(*) IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY metric ORDER BY value)
        + (count(*) OVER (PARTITION BY metric, value) - 1) / 2 AS place
    FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (line)) INTO NAME metric VALUE value)
), figures AS (
    SELECT a.metric AS indicator_a, b.metric AS indicator_b,
        nullif(corr(a.value, b.value), 'NaN') AS pearson,
        nullif(corr(a.place, b.place), 'NaN') AS spearman
    FROM ranked AS a JOIN ranked AS b USING (line)
    GROUP BY ALL
)
SELECT indicator_a, indicator_b, (SELECT count(*) FROM complete) AS count, pearson, spearman
FROM (
    SELECT a.metric AS indicator_a, b.metric AS indicator_b
    FROM $metric_names AS a JOIN $metric_names AS b ON a.number < b.number
)
LEFT JOIN figures USING (indicator_a, indicator_b)
