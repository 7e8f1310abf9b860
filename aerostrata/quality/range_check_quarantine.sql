SELECT ds, run_at, city_name, time, indicator, value,
    CASE WHEN value < min_value THEN 'low' ELSE 'high' END AS side
FROM (
    UNPIVOT silver_history ON COLUMNS(* EXCLUDE (ds, run_at, city_name, time))
    INTO NAME indicator VALUE value
)
JOIN indicator_limits USING (indicator)
WHERE value < min_value OR value > max_value
