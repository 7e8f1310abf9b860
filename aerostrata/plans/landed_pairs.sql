-- The silver rows that follow from the responses alone.
WITH weather_hours AS $bronze_weather, air_quality_hours AS $bronze_air_quality
SELECT * FROM $silver_merge
