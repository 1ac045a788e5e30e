WITH lines AS (
    SELECT file_id, parts[1] AS header, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (
        SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM daily_files
    )
), split AS (
    SELECT *, [
        nullif(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM lines
    WHERE line_no > 1 AND line <> ''
), judged AS (
    SELECT file_id, line_no, f, CASE
        WHEN header <> 'city,date,PM2.5,PM10,O3,SO2,NO2,CO,AQI' THEN 'header'
        WHEN len(f) <> 9 THEN 'fields'
        WHEN f[1] IS NULL OR try_strptime(f[2], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NULL
            OR NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') THEN 'key'
        WHEN f[9] IS NULL OR NOT regexp_full_match(f[9], '[+-]?\d+')
            OR len([t FOR t IN f[3:8] IF NOT regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)')]) > 0 THEN 'value'
        ELSE 'ok' END AS verdict
    FROM split
)
SELECT file_id, line_no, verdict, f[1] AS city, f[2][:10]::DATE AS obs_date, f[3]::DOUBLE AS pm25, f[4]::DOUBLE AS pm10,
    f[5]::DOUBLE AS o3, f[6]::DOUBLE AS so2, f[7]::DOUBLE AS no2, f[8]::DOUBLE AS co, f[9]::INT AS aqi
FROM (SELECT * REPLACE (if(verdict = 'ok', f, NULL) AS f) FROM judged)
