WITH wanted AS (
    SELECT *, unnest(['temperature', 'precipitation', 'wind_speed']) AS feature
    FROM (SELECT city, obs_date, aqi, unnest([0, 1, 2]) AS days_later FROM ${air_days})
), weather AS (
    SELECT city, obs_date, unnest(['temperature', 'precipitation', 'wind_speed']) AS feature,
        unnest([temperature, precipitation, wind_speed]) AS v
    FROM ${weather_days}
)
SELECT a.city, a.feature, days_later, count(v) AS samples, nullif(corr(v, aqi), 'NaN') AS r
FROM wanted AS a
LEFT JOIN weather AS w ON w.city = a.city AND w.feature = a.feature AND w.obs_date = a.obs_date - days_later
GROUP BY ALL
