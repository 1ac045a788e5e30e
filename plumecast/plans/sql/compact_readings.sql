SELECT
    city, station_id, ts, received_at,
    min(received_at) OVER reading AS first_received_at,
    count(*) OVER reading AS versions,
    if(isfinite(pm25), pm25, NULL) AS pm25,
    if(isfinite(pm10), pm10, NULL) AS pm10,
    if(isfinite(o3), o3, NULL) AS o3,
    if(isfinite(so2), so2, NULL) AS so2,
    if(isfinite(no2), no2, NULL) AS no2,
    if(isfinite(co_ug), co_ug, NULL) AS co_ug
FROM (SELECT DISTINCT * FROM hourly_readings)
WINDOW reading AS (PARTITION BY city, station_id, ts)
QUALIFY received_at = max(received_at) OVER reading
