WITH targets AS (
    SELECT city, aqi, [
        lag(aqi) OVER series,
        avg(aqi) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        avg(aqi) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    ] AS guesses, count(*) OVER (PARTITION BY city) AS n
    FROM ${air_days}
    WHERE obs_date BETWEEN '2023-01-01' AND '2025-12-31'
    WINDOW series AS (PARTITION BY city ORDER BY obs_date)
    QUALIFY n > 14 AND row_number() OVER series > 14 + (n - 14) * 4 // 5
)
SELECT city, baseline, count(*) AS samples, avg((guess - aqi) ** 2) AS mse, avg(abs(guess - aqi)) AS mae,
    CASE WHEN samples = 1 THEN NULL WHEN min(aqi) = max(aqi) THEN (mse = 0)::INT ELSE 1 - mse / var_pop(aqi) END AS r2
FROM (SELECT city, aqi, unnest(['last', 'mean_3', 'mean_7']) AS baseline, unnest(guesses) AS guess FROM targets)
GROUP BY city, baseline
