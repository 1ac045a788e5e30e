WITH polluted AS (
    SELECT *, obs_date - lag(obs_date) OVER (PARTITION BY city ORDER BY obs_date) IS DISTINCT FROM 1 AS opens
    FROM ${air_days}
    WHERE aqi >= 100
)
SELECT city, start_date, max(obs_date) AS end_date, count(*)::INT AS days, max(aqi) AS peak_aqi,
    first(obs_date ORDER BY aqi DESC, obs_date) AS peak_date, avg(aqi) AS mean_aqi
FROM (SELECT *, max(if(opens, obs_date, NULL)) OVER (PARTITION BY city ORDER BY obs_date) AS start_date FROM polluted)
GROUP BY ALL
