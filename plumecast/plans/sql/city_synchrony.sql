WITH listed AS (FROM ${air_days} JOIN cities USING (city))
SELECT a.city AS city_a, b.city AS city_b, province, count(*) AS common_days, nullif(corr(a.aqi, b.aqi), 'NaN') AS r,
    avg(abs(a.aqi - b.aqi)) AS mean_abs_gap
FROM listed AS a JOIN listed AS b USING (province, obs_date)
WHERE a.ordinal < b.ordinal
GROUP BY ALL
HAVING count(*) >= 30
