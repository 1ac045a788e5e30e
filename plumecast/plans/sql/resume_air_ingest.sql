WITH wanted AS (
    SELECT city FROM cities WHERE '历史日数据_' || city || '.xlsx' NOT IN (SELECT file_name FROM workbooks)
)
SELECT
    city,
    CASE
        WHEN city NOT IN (FROM wanted) THEN 'skipped'
        WHEN count(aqi) > 0 THEN 'ingested'
        WHEN city IN (SELECT city FROM air_responses) THEN 'failed'
        ELSE 'pending'
    END AS outcome,
    count(aqi) AS days, min(obs_date) AS first_date, max(obs_date) AS last_date, avg(aqi) AS mean_aqi
FROM cities
LEFT JOIN (FROM ${ingest_air_history} JOIN wanted USING (city)) USING (city)
GROUP BY city
