SELECT *, list_sum(list_value(*COLUMNS('^nulls_')))::BIGINT AS total_nulls,
    (1 - total_nulls / (total_records * 12)) * 100 AS completeness
FROM (
    SELECT ds, count(*) AS total_records, 12 AS total_columns,
        date_sub('day', min(time), max(time))::INTEGER AS date_range_days,
        count(*) - count(COLUMNS(* EXCLUDE (ds, run_at))) AS "nulls_\0"
    FROM silver_history
    GROUP BY ds
)
