WITH given_concentrations AS (
    SELECT location_id, pub_time, aqi, coalesce(pm25, 15) AS pm25, coalesce(pm10, 25) AS pm10, coalesce(o3, 40) AS o3,
        coalesce(so2, 8) AS so2, coalesce(no2, 15) AS no2, coalesce(co, 0.5) AS co
    FROM ${live_publications}
)
SELECT location_id, count(*) AS observations, count(gap) AS compared, count(*) FILTER (gap = 0) AS agreeing,
    avg(gap) AS mean_difference, max(abs(gap))::INT AS max_abs_difference
FROM (SELECT location_id, aqi - trunc(max(sub_index)) AS gap FROM ${sub_indices} GROUP BY location_id, pub_time, aqi)
GROUP BY ALL
