FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY obs_date DESC)::INT AS file_row FROM ${air_days})
WHERE obs_date BETWEEN '2023-01-01' AND '2025-12-31' AND city IN (SELECT city FROM cities WHERE featured)
