SELECT city, obs_date, coalesce(pm25, 15) AS pm25, coalesce(pm10, 25) AS pm10, coalesce(o3, 40) AS o3,
    coalesce(so2, 8) AS so2, coalesce(no2, 15) AS no2, coalesce(co, 0.5) AS co, aqi
FROM ${fetched_air_days}
WHERE obs_date BETWEEN '2026-01-01' AND '2026-06-01' AND city IN (SELECT city FROM cities)
