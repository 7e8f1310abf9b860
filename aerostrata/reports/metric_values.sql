-- The nine analysed indicators of silver in long form, nulls included.
SELECT ds, run_at, city_name, metric, value
FROM silver_history
UNPIVOT INCLUDE NULLS (
    value FOR metric IN (COLUMNS(* EXCLUDE (ds, run_at, city_name, time, wind_direction_10m)))
)
