WITH hourly AS (
    SELECT location_id, date_trunc('hour', pub_time) AS hour_start, aqi
    FROM ${live_publications}
    QUALIFY pub_time = max(pub_time) OVER (PARTITION BY location_id, hour_start)
)
SELECT province, hour_start, count(*) AS city_count, min(aqi) AS min_aqi, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi
FROM hourly JOIN ${resolve_locations} USING (location_id) JOIN cities USING (city)
WHERE aqi IS NOT NULL
GROUP BY ALL
