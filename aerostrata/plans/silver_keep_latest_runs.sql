SELECT DISTINCT * FROM silver_history QUALIFY run_at = max(run_at) OVER (PARTITION BY ds, city_name)
