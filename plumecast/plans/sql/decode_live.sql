WITH texts AS (
    SELECT *, replace(doc ->> '$.now.pubTime', 'Z', '+00:00') AS published, [
        if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)'), TRY_CAST(t AS DOUBLE), NULL)
        FOR t IN doc ->> ['$.now.pm2p5', '$.now.pm10', '$.now.o3', '$.now.so2', '$.now.no2', '$.now.co']
    ] AS numbers
    FROM ${live_verdicts}
    WHERE verdict = 'ok'
)
SELECT
    response_id, location_id, fetched_at,
    CASE WHEN regexp_full_match(published, '\d{4}-\d\d-\d\dT\d\d:\d\d[+-]\d\d:\d\d') THEN
        try_strptime(published[:16], '%Y-%m-%dT%H:%M')
        + to_minutes(480 - published[17:19]::INT * 60 - (published[17] || published[21:22])::INT)
    END AS pub_time,
    if(regexp_full_match(doc ->> '$.now.aqi', '[+-]?\d+'), TRY_CAST(doc ->> '$.now.aqi' AS INT), NULL) AS aqi,
    doc ->> '$.now.category' AS category,
    doc ->> '$.now.primary' AS primary_pollutant,
    numbers[1] AS pm25, numbers[2] AS pm10, numbers[3] AS o3, numbers[4] AS so2, numbers[5] AS no2, numbers[6] AS co
FROM texts
