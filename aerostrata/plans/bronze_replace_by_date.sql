SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM weather_hours UNION ALL SELECT *, true FROM $bronze_weather)
QUALIFY rank() OVER (PARTITION BY ds, city_name ORDER BY run_at DESC, is_new DESC) = 1
