WITH requests AS (
    SELECT ds, run_at, feed, city_name, count(DISTINCT response_id) AS attempts,
        count(DISTINCT response_id) FILTER (status IS DISTINCT FROM 200) AS failures,
        attempts = failures AS failed, feed IN ('weather_data', 'air_quality_data') AS is_merged
    FROM feed_responses
    GROUP BY ds, run_at, feed, city_name
), traced AS (
    SELECT *, is_merged AND bool_and(failed) OVER (PARTITION BY ds, run_at, feed) AS is_down
    FROM requests
    LEFT JOIN (SELECT ds, run_at, feed, city_name, true AS sound FROM $run_documents)
        USING (ds, run_at, feed, city_name)
    LEFT JOIN (SELECT ds, run_at, city_name, count(*) AS pairs FROM $landed_pairs GROUP BY ALL)
        USING (ds, run_at, city_name)
)
SELECT ds, run_at, feed, city_name, attempts, failures,
    if(is_merged, coalesce(pairs, 0), 0) AS silver_rows,
    CASE
        WHEN failed THEN 'failed'
        WHEN NOT is_merged THEN 'landed_only'
        WHEN sound IS NULL THEN 'unsound'
        WHEN pairs IS NULL THEN 'unpaired'
        ELSE 'merged'
    END AS outcome,
    CASE
        WHEN bool_or(is_down) OVER run THEN 'outage'
        WHEN bool_or(failed) OVER run THEN 'partial'
        ELSE 'complete'
    END AS run_state
FROM traced
WINDOW run AS (PARTITION BY ds, run_at)
