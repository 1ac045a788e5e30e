WITH compared AS (
    SELECT city, count(gap) AS matched_days, count(*) - count(gap) AS unstored_days, avg(gap) AS mean_difference,
        avg(abs(gap)) AS mean_abs_difference, min(obs_date) AS first_date, max(obs_date) AS last_date,
        first(obs_date ORDER BY abs(gap) DESC, obs_date) FILTER (gap IS NOT NULL) AS worst_date
    FROM (
        SELECT city, obs_date, r.aqi - s.aqi AS gap
        FROM ${rollup_daily_aqi} AS r LEFT JOIN ${air_days} AS s USING (city, obs_date)
    )
    GROUP BY ALL
)
SELECT
    city, matched_days, unstored_days,
    (SELECT count(DISTINCT obs_date) FROM daily_air WHERE city = c.city AND obs_date BETWEEN first_date AND last_date)
        - matched_days AS unmeasured_days,
    mean_difference, mean_abs_difference, worst_date
FROM compared AS c
