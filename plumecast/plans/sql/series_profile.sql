WITH days AS (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY city ORDER BY obs_date) - 1 AS gap,
        (city, obs_date) NOT IN (SELECT (city, obs_date) FROM daily_weather) AS lacks_weather
    FROM ${air_days}
)
SELECT
    city,
    city IN (SELECT city FROM cities) AS listed,
    count(obs_date) AS days,
    (SELECT count(*) FROM daily_air WHERE city = known.city) - count(obs_date) AS repeated_rows,
    min(obs_date) AS first_date,
    max(obs_date) AS last_date,
    coalesce(max(obs_date) - min(obs_date) + 1, 0)::INT AS span_days,
    coalesce(max(gap), 0)::INT AS longest_gap,
    count(obs_date) - count(pm25 + pm10 + o3 + so2 + no2 + co) AS incomplete_days,
    count(*) FILTER (lacks_weather) AS days_without_weather
FROM (SELECT city FROM cities UNION SELECT city FROM daily_air) AS known
LEFT JOIN days USING (city)
GROUP BY city
