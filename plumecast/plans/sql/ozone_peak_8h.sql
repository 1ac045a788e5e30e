WITH ozone AS (
    SELECT city, ts::DATE AS obs_date, hour(ts) AS clock_hour, o3 FROM ${compact_readings} WHERE o3 IS NOT NULL
), peaks AS (
    SELECT city, obs_date, sum(o3) / count(*) AS o3_peak, peak_start::INT AS peak_start
    FROM (SELECT *, unnest(range(17)) AS peak_start FROM ozone)
    WHERE clock_hour - peak_start BETWEEN 0 AND 7
    GROUP BY city, obs_date, peak_start
    HAVING count(DISTINCT clock_hour) >= 6
    QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY o3_peak DESC, peak_start) = 1
), days AS (
    FROM (SELECT city, obs_date, sum(o3) / count(*) AS o3_mean FROM ozone GROUP BY ALL)
    LEFT JOIN peaks USING (city, obs_date)
), given_concentrations AS (
    SELECT *, unnest(['mean', 'peak']) AS kind, unnest([o3_mean, o3_peak]) AS o3, 0 AS pm25, 0 AS pm10, 0 AS so2,
        0 AS no2, 0 AS co
    FROM days
)
SELECT city, obs_date, o3_mean, o3_peak, peak_start, max(sub_index) FILTER (kind = 'mean') AS mean_index,
    max(sub_index) FILTER (kind = 'peak') AS peak_index
FROM ${sub_indices}
WHERE pollutant = 'o3'
GROUP BY ALL
