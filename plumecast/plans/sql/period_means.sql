-- Unrounded means and the index of given_hours, per city and whatever those rows name as their period.
WITH means AS (
    SELECT city, period, count(*) AS readings, sum(pm25) / count(pm25) AS pm25, sum(pm10) / count(pm10) AS pm10,
        sum(o3) / count(o3) AS o3, sum(so2) / count(so2) AS so2, sum(no2) / count(no2) AS no2,
        sum(co_ug) / count(co_ug) / 1000 AS co
    FROM given_hours
    GROUP BY ALL
), given_concentrations AS (
    SELECT city, period, coalesce(pm25, 15) AS pm25, coalesce(pm10, 25) AS pm10, coalesce(o3, 40) AS o3,
        coalesce(so2, 8) AS so2, coalesce(no2, 15) AS no2, coalesce(co, 0.5) AS co
    FROM means
)
SELECT *
FROM means
JOIN (SELECT city, period, trunc(max(sub_index))::INT AS aqi FROM ${sub_indices} GROUP BY ALL) USING (city, period)
