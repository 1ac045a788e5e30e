-- The rows of given_air with their weather, gaps filled from the city's earlier rows.
SELECT * REPLACE (
    coalesce(last_value(temperature IGNORE NULLS) OVER so_far, 0) AS temperature,
    coalesce(last_value(precipitation IGNORE NULLS) OVER so_far, 0) AS precipitation,
    coalesce(last_value(wind_speed IGNORE NULLS) OVER so_far, 0) AS wind_speed
)
FROM given_air LEFT JOIN ${weather_days} USING (city, obs_date)
WINDOW so_far AS (PARTITION BY city ORDER BY obs_date)
