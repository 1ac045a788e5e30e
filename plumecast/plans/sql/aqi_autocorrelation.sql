WITH numbered AS (SELECT city, aqi, row_number() OVER (PARTITION BY city ORDER BY obs_date) AS n FROM ${air_days})
SELECT a.city, lag_rows, count(b.aqi) AS samples, nullif(corr(a.aqi, b.aqi), 'NaN') AS r
FROM (SELECT *, unnest(range(1, 15))::INT AS lag_rows FROM numbered) AS a
LEFT JOIN numbered AS b ON b.city = a.city AND b.n = a.n - lag_rows
GROUP BY ALL
