WITH needs AS (
    SELECT city, 'air' AS source, air_lat AS lat, air_lon AS lon, DATE '2026-06-01' AS until FROM cities
    UNION ALL SELECT city, 'weather', weather_lat, weather_lon, DATE '2026-06-05' FROM cities
), present AS (
    SELECT city, 'air' AS source, obs_date FROM daily_air UNION ALL SELECT city, 'weather', obs_date FROM daily_weather
), missing AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY city, source ORDER BY obs_date)::INT AS run
    FROM (SELECT *, unnest(generate_series(DATE '2023-01-01', until, INTERVAL 1 DAY))::DATE AS obs_date FROM needs)
    ANTI JOIN present USING (city, source, obs_date)
)
SELECT city, source, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS days, lat, lon
FROM missing
GROUP BY city, source, run, lat, lon
