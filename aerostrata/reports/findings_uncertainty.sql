WITH omissions AS (
    SELECT ds, city_name AS omitted FROM silver_history UNION SELECT ds, NULL FROM silver_history
), remainders AS (
    SELECT * REPLACE ({'day': ds, 'omitted': omitted} AS ds)
    FROM main.silver_history
    JOIN omissions USING (ds)
    WHERE city_name IS DISTINCT FROM omitted
), figures AS (
    SELECT omissions.*, found.* EXCLUDE (ds, dry_pm2_5, wet_pm2_5, peak_hours, lowest_hours)
    FROM omissions
    LEFT JOIN (WITH silver_history AS (FROM remainders) SELECT * FROM $gold_findings) AS found
        ON found.ds.day = omissions.ds AND found.ds.omitted IS NOT DISTINCT FROM omissions.omitted
), compared AS (
    SELECT *, max(value) FILTER (omitted IS NULL) OVER (PARTITION BY ds, finding) AS estimate
    FROM figures UNPIVOT INCLUDE NULLS (value FOR finding IN (COLUMNS(* EXCLUDE (ds, omitted))))
), ranked AS (
    SELECT *, max(abs(value - estimate)) OVER (PARTITION BY ds, finding)
        - abs(value - estimate) <= 1e-9 AS sways
    FROM compared
    WHERE omitted IS NOT NULL
), summed AS (
    SELECT ds, finding, estimate, count(*) AS cities, sqrt((cities - 1) * var_pop(value)) AS error,
        min({'city': omitted, 'value': value}) FILTER (sways) AS swaying,
        cities >= 2 AND count(value) = cities AND estimate IS NOT NULL AS defined
    FROM ranked
    GROUP BY ds, finding, estimate
)
SELECT ds, finding, estimate, cities, if(defined, error, NULL) AS std_error,
    if(defined, swaying.city, NULL) AS swaying_city, if(defined, swaying.value, NULL) AS without_city
FROM summed
