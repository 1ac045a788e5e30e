WITH neighbours AS (
    SELECT a.city, b.city AS neighbour, 2 * 6371 * asin(sqrt(pow(sin(radians(b.air_lat - a.air_lat) / 2), 2)
        + cos(radians(a.air_lat)) * cos(radians(b.air_lat)) * pow(sin(radians(b.air_lon - a.air_lon) / 2), 2))) AS km
    FROM cities a JOIN cities b ON a.city <> b.city
    QUALIFY row_number() OVER (PARTITION BY a.city ORDER BY round(km, 9), b.ordinal) <= 5
), days AS ${air_days}, estimates AS (
    SELECT n.city, obs_date, count(*) AS donors, weighted_avg(aqi, 1 / pow(greatest(km, 1), 2)) AS estimated_aqi
    FROM neighbours n JOIN days ON days.city = neighbour
    GROUP BY ALL
), calendar AS (
    SELECT city, unnest(generate_series(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 DAY))::DATE AS obs_date
    FROM cities
)
SELECT city, obs_date, coalesce(donors, 0)::INT AS donors, estimated_aqi,
    avg(abs(estimated_aqi - aqi)) OVER (PARTITION BY city) AS city_mae
FROM calendar LEFT JOIN estimates USING (city, obs_date) LEFT JOIN days USING (city, obs_date)
QUALIFY aqi IS NULL
