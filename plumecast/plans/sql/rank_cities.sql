SELECT city, province, days, mean_aqi, row_number() OVER (ORDER BY mean_aqi, city) AS overall_rank,
    if(province IS NULL, NULL, row_number() OVER (PARTITION BY province ORDER BY mean_aqi, city)) AS province_rank
FROM (SELECT city, count(*) AS days, sum(aqi)::DOUBLE / count(*) AS mean_aqi FROM ${air_days} GROUP BY ALL)
LEFT JOIN cities USING (city)
