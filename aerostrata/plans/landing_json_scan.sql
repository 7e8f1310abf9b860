SELECT ds, feed, city_name, strlen(body) AS body_bytes, sha256(body) AS body_sha256,
    CASE WHEN json_type(hourly, 'time') = 'ARRAY'
        THEN json_array_length(hourly, 'time')::INTEGER END AS hours
FROM $parsed_responses
WHERE status = 200
QUALIFY body <> '' AND row_number() OVER (
    PARTITION BY ds, feed, city_name ORDER BY received_at DESC, response_id DESC
) = 1
