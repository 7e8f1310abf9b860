-- The last successful response of each run, feed and city, if it is sound.
SELECT *
FROM $sound_responses
WHERE response_id IN (
    SELECT last(response_id ORDER BY received_at, response_id)
    FROM feed_responses
    WHERE status = 200
    GROUP BY ds, run_at, feed, city_name
)
