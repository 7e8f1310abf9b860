-- Each distinct response, with its body as JSON if that is one valid object.
SELECT *,
    CASE WHEN json_type(document, '$.hourly') = 'OBJECT' THEN document -> 'hourly' END AS hourly
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
        THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM feed_responses)
)
