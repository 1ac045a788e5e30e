WITH fresh AS (
    WITH given_air AS ${upsert_daily_files}
    SELECT *, list_value(*COLUMNS(* EXCLUDE (city, obs_date))) AS vector FROM ${current_features}
), stored AS (
    SELECT city, obs_date, list_value(*COLUMNS(* EXCLUDE (city, obs_date))) AS earlier FROM ${serving_features}
)
SELECT * EXCLUDE (vector, earlier), if(earlier IS NULL, 'added', 'changed') AS change_kind
FROM fresh LEFT JOIN stored USING (city, obs_date)
WHERE earlier IS NULL OR list_max([abs(v - earlier[i]) FOR v, i IN vector]) > 1e-9
