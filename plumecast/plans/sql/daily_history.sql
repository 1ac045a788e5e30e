-- The consolidated history. SQL cannot unzip workbooks, so their days are given_workbook_days.
WITH offered AS (
    SELECT *, 1 AS preference, 'stored' AS source FROM ${upsert_daily_files}
    UNION ALL BY NAME SELECT *, 2 AS preference, 'workbook' AS source FROM given_workbook_days
    UNION ALL BY NAME SELECT *, 3 AS preference, 'response' AS source FROM ${ingest_air_history}
    UNION ALL BY NAME SELECT *, 4 AS preference, 'station' AS source FROM ${rollup_daily_aqi}
)
SELECT city, obs_date, pm25, pm10, o3, so2, no2, co, aqi, source, (count(*) OVER day)::INT AS source_count,
    (max(aqi) OVER day)::BIGINT - min(aqi) OVER day AS aqi_range
FROM offered
WINDOW day AS (PARTITION BY city, obs_date)
QUALIFY preference = min(preference) OVER day
