WITH readings AS ${compact_readings}, checked AS (
    UNPIVOT readings ON pm25, pm10, o3, so2, no2, co_ug INTO NAME pollutant VALUE value
), judged AS (
    SELECT a.city, a.station_id, a.ts, a.pollutant, a.value < 0 AS negative,
        count(b.value) >= 3 AND a.value > 5 * median(b.value) AS spike
    FROM checked a LEFT JOIN checked b
        ON (a.city, a.station_id, a.pollutant) = (b.city, b.station_id, b.pollutant) AND b.value > 0 AND b.ts <> a.ts
        AND b.ts BETWEEN a.ts - INTERVAL 3 HOUR AND a.ts + INTERVAL 3 HOUR
    GROUP BY a.city, a.station_id, a.ts, a.pollutant, a.value
), screened AS (
    WITH given_hours AS (
        SELECT city, ts::DATE AS period, if('pm25' IN rejected, NULL, pm25) AS pm25,
            if('pm10' IN rejected, NULL, pm10) AS pm10, if('o3' IN rejected, NULL, o3) AS o3,
            if('so2' IN rejected, NULL, so2) AS so2, if('no2' IN rejected, NULL, no2) AS no2,
            if('co_ug' IN rejected, NULL, co_ug) AS co_ug
        FROM readings LEFT JOIN (
            SELECT city, station_id, ts, list(pollutant) AS rejected FROM judged WHERE negative OR spike GROUP BY ALL
        ) USING (city, station_id, ts)
    )
    FROM ${stored_means}
), counts AS (
    SELECT city, ts::DATE AS obs_date, count(*) AS checked, count(*) FILTER (negative) AS negatives,
        count(*) FILTER (spike) AS spikes
    FROM judged GROUP BY ALL
)
SELECT city, obs_date, coalesce(checked, 0) AS checked_values, coalesce(negatives, 0) AS negatives,
    coalesce(spikes, 0) AS spikes, raw.aqi AS raw_aqi, screened.aqi AS screened_aqi
FROM ${rollup_daily_aqi} raw JOIN screened USING (city, obs_date) LEFT JOIN counts USING (city, obs_date)
