SELECT ds, run_at, city_name, time, has_precipitation, wind_category, temp_category, hour
FROM $labelled_history
