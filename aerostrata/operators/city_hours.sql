-- Each city-hour once, with the values of its latest run.
SELECT city_name, time, max(COLUMNS(* EXCLUDE (ds, city_name, time)))
FROM (FROM silver_history QUALIFY run_at = max(run_at) OVER (PARTITION BY city_name, time))
GROUP BY city_name, time
