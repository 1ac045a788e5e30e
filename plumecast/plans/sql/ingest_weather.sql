SELECT * EXCLUDE (response_id)
FROM ${decode_weather}
WHERE obs_date BETWEEN '2023-01-01' AND '2026-06-05' AND city IN (SELECT city FROM cities)
