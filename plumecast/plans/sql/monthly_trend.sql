WITH days AS (SELECT city, date_trunc('month', obs_date)::DATE AS month_start, aqi FROM ${air_days})
SELECT
    m.city, m.month_start,
    count(*) FILTER (d.month_start = m.month_start) AS days,
    avg(aqi) FILTER (d.month_start = m.month_start) AS mean_aqi,
    avg(aqi) FILTER (d.month_start = m.month_start - INTERVAL 1 YEAR) AS prior_year_mean,
    avg(aqi) FILTER (d.month_start > m.month_start - INTERVAL 1 YEAR) AS trailing_year_mean
FROM (SELECT DISTINCT city, month_start FROM days) AS m
JOIN days AS d ON d.city = m.city AND d.month_start BETWEEN m.month_start - INTERVAL 1 YEAR AND m.month_start
GROUP BY ALL
