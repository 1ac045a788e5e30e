SELECT
    city, year(obs_date)::INT AS obs_year, count(*) AS days,
    count(*) FILTER (aqi < 50) AS band_1,
    count(*) FILTER (aqi BETWEEN 50 AND 74) AS band_2,
    count(*) FILTER (aqi BETWEEN 75 AND 99) AS band_3,
    count(*) FILTER (aqi BETWEEN 100 AND 150) AS band_4,
    count(*) FILTER (aqi > 150) AS band_5,
    (band_1 + band_2 + band_3) / days AS good_share
FROM ${air_days}
GROUP BY city, obs_year
