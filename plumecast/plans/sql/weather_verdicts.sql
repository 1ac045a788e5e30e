WITH given_responses AS (FROM weather_responses), given_series AS (
    SELECT *,
        [if(length(t) = 10, try_strptime(t, '%Y-%m-%d')::DATE, NULL) FOR t IN doc ->> '$.daily.time[*]'] AS times,
        [doc -> '$.daily.temperature_2m_mean[*]', doc -> '$.daily.precipitation_sum[*]',
            doc -> '$.daily.wind_speed_10m_max[*]'] AS lists
    FROM ${response_documents}
)
FROM ${series_verdicts}
