WITH expected AS (
    SELECT response_id, hourly, unnest(list_prepend('time', indicators)) AS name
    FROM $parsed_responses JOIN feeds USING (feed)
), arrays AS (
    SELECT response_id,
        bool_and(json_type(hourly -> name) IS NOT DISTINCT FROM 'ARRAY') AS complete,
        count(DISTINCT json_array_length(hourly -> name)) AS lengths,
        bool_and(list_has_all(
            CASE
                WHEN name = 'time' THEN ['NULL', 'VARCHAR']
                WHEN name IN ('relative_humidity_2m', 'wind_direction_10m')
                    THEN ['NULL', 'BIGINT', 'UBIGINT']
                ELSE ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']
            END,
            json_type(hourly -> name, '$[*]')
        )) AS well_typed
    FROM expected
    GROUP BY response_id
)
SELECT response_id, ds, feed, city_name,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN feed NOT IN (SELECT feed FROM feeds) THEN 'unknown_feed'
        WHEN document IS NULL THEN 'malformed'
        WHEN hourly IS NULL THEN 'no_hourly'
        WHEN NOT complete THEN 'missing_array'
        WHEN lengths > 1 THEN 'unequal_lengths'
        WHEN NOT well_typed THEN 'wrong_type'
        WHEN len(times) = 0 THEN 'empty'
        WHEN len([
            t FOR t IN times IF strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = t
        ]) < len(times) THEN 'bad_time'
        WHEN list_unique(times) < len(times) THEN 'repeated_time'
        ELSE 'ok'
    END AS verdict
FROM (SELECT *, hourly ->> '$.time[*]' AS times FROM $parsed_responses)
LEFT JOIN arrays USING (response_id)
