SELECT
    province, (month(obs_date) % 12 // 3 + 1)::INT AS season, dominant, count(*) AS city_days,
    count(*) / sum(count(*)) OVER (PARTITION BY province, season) AS share,
    avg(greatest(pm25_index, pm10_index, o3_index, so2_index, no2_index, co_index)) AS mean_index
FROM ${pollutant_sub_indices} JOIN cities USING (city)
WHERE dominant IS NOT NULL
GROUP BY province, season, dominant
