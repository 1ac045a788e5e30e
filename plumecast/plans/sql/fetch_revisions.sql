WITH fetched AS (
    FROM (
        SELECT city, unnest(times) AS ts, unnest(lists[1])::DOUBLE AS pm25, unnest(lists[2])::DOUBLE AS pm10,
            unnest(lists[3])::DOUBLE AS o3, unnest(lists[4])::DOUBLE AS so2, unnest(lists[5])::DOUBLE AS no2,
            unnest(lists[6])::DOUBLE AS co_ug, response_id, fetched_at, generate_subscripts(times, 1) AS place
        FROM ${air_verdicts}
        WHERE verdict = 'ok'
    )
    QUALIFY row_number() OVER (PARTITION BY response_id, ts ORDER BY place DESC) = 1
), versions AS MATERIALIZED (
    SELECT *, ts::DATE AS period, [pm25, pm10, o3, so2, no2, co_ug] AS reading,
        row_number() OVER (PARTITION BY city, ts ORDER BY fetched_at, response_id) AS version,
        count(*) OVER (PARTITION BY city, ts) AS fetches
    FROM fetched
), first_hours AS (FROM versions WHERE version = 1), newest_hours AS (FROM versions WHERE version = fetches),
first_days AS (WITH given_hours AS (FROM first_hours) SELECT city, period, aqi AS first_aqi FROM ${period_means}),
newest_days AS (WITH given_hours AS (FROM newest_hours) SELECT city, period, aqi AS newest_aqi FROM ${period_means}),
counts AS (
    SELECT city, period, count(*) AS hours, count(*) FILTER (a.fetches > 1) AS refetched_hours,
        count(*) FILTER (a.reading IS DISTINCT FROM b.reading) AS revised_hours
    FROM first_hours AS a JOIN newest_hours AS b USING (city, period, ts)
    GROUP BY ALL
)
SELECT city, period AS obs_date, hours, refetched_hours, revised_hours, first_aqi, newest_aqi,
    list_sum([(newest_aqi >= edge)::INT - (first_aqi >= edge)::INT FOR edge IN [50, 75, 100, 151]])::INT AS band_shift
FROM counts JOIN first_days USING (city, period) JOIN newest_days USING (city, period)
