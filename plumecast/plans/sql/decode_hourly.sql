SELECT * EXCLUDE (fetched_at, place)
FROM (
    SELECT city, unnest(times) AS ts, unnest(lists[1])::DOUBLE AS pm25, unnest(lists[2])::DOUBLE AS pm10,
        unnest(lists[3])::DOUBLE AS o3, unnest(lists[4])::DOUBLE AS so2, unnest(lists[5])::DOUBLE AS no2,
        unnest(lists[6])::DOUBLE AS co_ug, response_id, fetched_at, generate_subscripts(times, 1) AS place
    FROM ${air_verdicts}
    WHERE verdict = 'ok'
)
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
