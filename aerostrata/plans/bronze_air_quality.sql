SELECT ds, run_at, time, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone, city_name
FROM $stream_bronze_ingest
WHERE response_id IN (SELECT response_id FROM $run_documents)
