SELECT city, obs_date, province, aqi, min(aqi) OVER same AS province_min, max(aqi) OVER same AS province_max,
    avg(aqi) OVER same AS province_mean, count(*) OVER same AS province_cities
FROM ${air_days} JOIN cities USING (city)
WINDOW same AS (PARTITION BY province, obs_date)
QUALIFY featured
