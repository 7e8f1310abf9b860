WITH listed AS (
    SELECT nfc_normalize(lower(trim(city_name, ' '))) AS folded, list(city_name) AS spellings
    FROM cities
    GROUP BY ALL
), matched AS (
    SELECT silver_history.*, city_name AS polled_name, spellings,
        CASE
            WHEN list_contains(spellings, city_name) THEN 'exact'
            WHEN len(spellings) = 1 THEN 'respelled'
            WHEN len(spellings) > 1 THEN 'ambiguous'
            ELSE 'unlisted'
        END AS name_match
    FROM silver_history
    LEFT JOIN listed ON folded = nfc_normalize(lower(trim(city_name, ' ')))
)
SELECT * EXCLUDE (spellings)
    REPLACE (if(name_match = 'respelled', spellings[1], city_name) AS city_name)
FROM matched
