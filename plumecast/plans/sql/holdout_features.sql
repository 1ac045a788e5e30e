WITH given_air AS (FROM ${air_days} WHERE obs_date BETWEEN '2026-01-01' AND '2026-06-01')
FROM ${current_features}
