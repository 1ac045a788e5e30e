-- The panel's history, each city's rows numbered from 1 and counted.
SELECT *, row_number() OVER (PARTITION BY city ORDER BY obs_date) AS row_no, count(*) OVER (PARTITION BY city) AS n
FROM ${build_panel}
WHERE obs_date BETWEEN '2023-01-01' AND '2025-12-31'
