WITH keys AS (
    SELECT ds, city_name, coalesce(w, 0) AS w, coalesce(a, 0) AS a, typed_time IS NOT NULL AS valid
    FROM (SELECT ds, run_at, city_name, time, count(*) AS w FROM weather_hours GROUP BY ALL)
    FULL JOIN (
        SELECT ds, run_at, city_name, time, count(*) AS a FROM air_quality_hours GROUP BY ALL
    ) USING (ds, run_at, city_name, time)
    LEFT JOIN $valid_times USING (time)
)
SELECT ds, city_name, sum(w)::BIGINT AS weather_rows, sum(a)::BIGINT AS air_rows,
    sum(if(valid, 0, w + a))::BIGINT AS bad_time_rows,
    sum(if(valid AND a = 0, w, 0))::BIGINT AS weather_unmatched,
    sum(if(valid AND w = 0, a, 0))::BIGINT AS air_unmatched,
    count(*) FILTER (valid AND w * a > 0) AS matched_keys,
    sum(if(valid, w * a, 0))::BIGINT AS merged_rows,
    count(*) FILTER (valid AND w * a > 1) AS multiplied_keys
FROM keys
GROUP BY ALL
