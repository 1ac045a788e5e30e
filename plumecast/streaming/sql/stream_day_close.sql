WITH feed AS (
    SELECT DISTINCT *, received_at >= ts::DATE + INTERVAL 30 HOUR AS late FROM hourly_readings
), closed AS (
    WITH hourly_readings AS (FROM feed WHERE NOT late)
    FROM ${rollup_daily_aqi}
)
SELECT city, obs_date, aqi, coalesce(readings, 0) AS readings, late_rows,
    (SELECT max(received_at) FROM feed) >= obs_date + INTERVAL 30 HOUR AS is_closed
FROM (SELECT city, ts::DATE AS obs_date, count(*) FILTER (late) AS late_rows FROM feed GROUP BY ALL)
LEFT JOIN closed USING (city, obs_date)
