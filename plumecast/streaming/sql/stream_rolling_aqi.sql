WITH given_hours AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts) + to_hours(unnest([6, 12, 18, 24])) AS period FROM ${compact_readings}
)
SELECT city, period AS window_end, readings, pm25 AS pm25_mean, aqi FROM ${period_means}
