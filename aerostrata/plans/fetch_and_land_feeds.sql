WITH requests AS (
    SELECT ds, feed, city_name
    FROM (SELECT DISTINCT ds FROM feed_responses), feeds, cities
    WHERE feed IN ('weather_data', 'air_quality_data')
), answers AS (
    SELECT *, CASE WHEN status = 200 THEN coalesce(body, '') END AS kept
    FROM feed_responses
    QUALIFY row_number() OVER (
        PARTITION BY ds, feed, city_name ORDER BY received_at DESC, response_id DESC
    ) = 1
)
SELECT ds, feed, city_name, response_id, status,
    CASE WHEN status = 200 THEN 'landed' WHEN response_id IS NULL THEN 'no_answer' ELSE 'failed' END
        AS outcome,
    strlen(kept) AS body_bytes, sha256(kept) AS body_sha256
FROM requests LEFT JOIN answers USING (ds, feed, city_name)
