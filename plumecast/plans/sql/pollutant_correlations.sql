WITH cells AS (
    SELECT city, obs_date, unnest(['pm25', 'pm10', 'o3', 'so2', 'no2', 'co', 'aqi']) AS feature,
        unnest([pm25, pm10, o3, so2, no2, co, aqi]) AS v
    FROM ${air_days}
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS samples, nullif(corr(a.v, b.v), 'NaN') AS r
FROM cells AS a JOIN cells AS b USING (city, obs_date)
GROUP BY ALL
