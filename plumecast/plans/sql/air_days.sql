-- The stored air rows, each once, with NaN and infinities as null.
SELECT DISTINCT
    city,
    obs_date,
    if(isfinite(pm25), pm25, NULL) AS pm25,
    if(isfinite(pm10), pm10, NULL) AS pm10,
    if(isfinite(o3), o3, NULL) AS o3,
    if(isfinite(so2), so2, NULL) AS so2,
    if(isfinite(no2), no2, NULL) AS no2,
    if(isfinite(co), co, NULL) AS co,
    aqi
FROM daily_air
