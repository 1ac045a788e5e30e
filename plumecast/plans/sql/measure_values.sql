-- One row per row of given_rows and scaled feature.
SELECT *,
    unnest(['pm25', 'pm10', 'o3', 'so2', 'no2', 'co', 'aqi', 'temperature', 'precipitation', 'wind_speed']) AS feature,
    unnest([pm25, pm10, o3, so2, no2, co, aqi, temperature, precipitation, wind_speed]) AS v
FROM given_rows
