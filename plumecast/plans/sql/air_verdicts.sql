WITH given_responses AS (FROM air_responses), given_series AS (
    SELECT *,
        [if(length(t) = 16, try_strptime(t, '%Y-%m-%dT%H:%M'), NULL) FOR t IN doc ->> '$.hourly.time[*]'] AS times,
        [doc -> '$.hourly.pm2_5[*]', doc -> '$.hourly.pm10[*]', doc -> '$.hourly.ozone[*]',
            doc -> '$.hourly.sulphur_dioxide[*]', doc -> '$.hourly.nitrogen_dioxide[*]',
            doc -> '$.hourly.carbon_monoxide[*]'] AS lists
    FROM ${response_documents}
)
FROM ${series_verdicts}
