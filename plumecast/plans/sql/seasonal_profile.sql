SELECT province, coalesce(y, 0)::INT AS obs_year, coalesce(s, 0)::INT AS season, count(*) AS city_days,
    avg(aqi) AS mean_aqi, max(aqi) AS max_aqi, avg(pm25) AS mean_pm25, avg(o3) AS mean_o3
FROM (SELECT *, year(obs_date) AS y, month(obs_date) % 12 // 3 + 1 AS s FROM ${air_days}) JOIN cities USING (city)
GROUP BY province, CUBE (y, s)
