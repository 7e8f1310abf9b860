SELECT temp_category,
    CASE WHEN relative_humidity_2m BETWEEN 0 AND 100
        THEN least(relative_humidity_2m // 20 * 20, 80)::INTEGER END AS humidity_from,
    avg(pm2_5) AS avg_pm2_5, avg(ozone) AS avg_ozone, avg(relative_humidity_2m) AS avg_humidity,
    count(*) AS count
FROM $labelled_history
GROUP BY ALL
