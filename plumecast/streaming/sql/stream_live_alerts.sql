WITH high AS (
    SELECT *, if(pub_time <= lag(pub_time) OVER in_time + INTERVAL 3 HOUR, NULL, pub_time) AS opening
    FROM ${live_publications}
    WHERE aqi >= 100
    WINDOW in_time AS (PARTITION BY location_id ORDER BY pub_time)
)
SELECT location_id, started_at, max(pub_time) AS ended_at, count(*) AS observations, max(aqi) AS peak_aqi
FROM (SELECT *, max(opening) OVER (PARTITION BY location_id ORDER BY pub_time) AS started_at FROM high)
GROUP BY ALL
