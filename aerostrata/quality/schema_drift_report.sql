WITH named AS (
    SELECT *, unnest(list_distinct(json_keys(hourly) || indicators)) AS indicator
    FROM $parsed_responses JOIN feeds USING (feed)
    WHERE status = 200 AND hourly IS NOT NULL
), drift AS (
    SELECT *, document -> 'hourly_units' -> indicator AS sent_unit, unnest([
        CASE WHEN indicator <> 'time' AND indicator NOT IN indicators THEN 'added' END,
        CASE WHEN NOT list_contains(json_keys(hourly), indicator) THEN 'missing' END,
        CASE WHEN indicator IN indicators AND json_type(sent_unit) = 'VARCHAR'
            AND (sent_unit ->> '$') <> unit THEN 'unit_changed' END
    ]) AS kind
    FROM named LEFT JOIN indicator_limits USING (indicator)
)
SELECT ds, feed, indicator, kind, count(*) AS responses, count(DISTINCT city_name) AS cities,
    min(received_at) AS first_seen
FROM drift
WHERE kind IS NOT NULL
GROUP BY ALL
