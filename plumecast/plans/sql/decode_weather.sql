SELECT * EXCLUDE (fetched_at, place)
FROM (
    SELECT city, unnest(times) AS obs_date, unnest(lists[1])::DOUBLE AS temperature,
        unnest(lists[2])::DOUBLE AS precipitation, unnest(lists[3])::DOUBLE AS wind_speed, response_id, fetched_at,
        generate_subscripts(times, 1) AS place
    FROM ${weather_verdicts}
    WHERE verdict = 'ok'
)
QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
