WITH delivered AS (
    SELECT city, obs_date, pm25, pm10, o3, so2, no2, co, aqi,
        if((city, obs_date) IN (SELECT (city, obs_date) FROM daily_air), 'replaced', 'inserted') AS origin, file_id
    FROM ${read_daily_files} JOIN daily_files USING (file_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
)
FROM delivered
UNION ALL SELECT *, 'kept', NULL FROM ${air_days} ANTI JOIN delivered USING (city, obs_date)
