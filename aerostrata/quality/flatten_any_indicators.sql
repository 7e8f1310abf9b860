WITH arrays AS (
    SELECT *, hourly -> indicator AS series, document -> 'hourly_units' -> indicator AS unit
    FROM (SELECT *, unnest(json_keys(hourly)) AS indicator FROM $parsed_responses)
    WHERE status = 200
    WINDOW response AS (PARTITION BY response_id)
    QUALIFY bool_or(indicator = 'time') OVER response
        AND bool_and(json_type(series) = 'ARRAY') OVER response
        AND count(DISTINCT json_array_length(series)) OVER response = 1
), elements AS (
    SELECT response_id, feed, city_name, indicator, unit,
        unnest(range(json_array_length(series)::BIGINT)) AS position,
        unnest(hourly -> '$.time[*]') AS time,
        unnest(series -> '$[*]') AS value
    FROM arrays
    WHERE indicator <> 'time'
)
SELECT response_id, feed, city_name, indicator, position::INTEGER AS position,
    CASE WHEN json_type(time) = 'VARCHAR' THEN time ->> '$' END AS time,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS value,
    CASE WHEN json_type(unit) = 'VARCHAR' THEN unit ->> '$' END AS unit
FROM elements
