WITH weather_hours AS $bronze_weather,
    air_quality_hours AS $bronze_air_quality,
    silver_history AS $silver_merge
SELECT * FROM $gold_reports
