SELECT province, obs_date, count(*) AS city_count, min(aqi) AS min_aqi, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi,
    first(city ORDER BY aqi, ordinal) AS cleanest_city, first(city ORDER BY aqi DESC, ordinal) AS worst_city
FROM ${air_days} JOIN cities USING (city)
GROUP BY ALL
