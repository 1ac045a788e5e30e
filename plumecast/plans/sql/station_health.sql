SELECT
    city, station_id, count(*) AS readings,
    count(*) FILTER (versions > 1) AS corrected,
    count(*) FILTER (first_received_at > ts + INTERVAL 2 HOUR) AS late,
    count(*) FILTER (pm25 + pm10 + o3 + so2 + no2 + co_ug IS NULL) AS with_nulls,
    count(*) FILTER (least(pm25, pm10, o3, so2, no2, co_ug) < 0) AS with_negatives,
    max(epoch_us(ts) - epoch_us(previous)) // 3600000000 AS longest_silence
FROM (SELECT *, lag(ts) OVER (PARTITION BY city, station_id ORDER BY ts) AS previous FROM ${compact_readings})
GROUP BY ALL
