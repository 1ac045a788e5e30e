-- For each row of given_features, the 14 rows that end there, and the row after them.
SELECT city, row_number() OVER series - 14 AS seq_idx, count(*) OVER (PARTITION BY city) - 14 AS m,
    lag(obs_date, 13) OVER series AS first_date, obs_date AS last_date, lead(obs_date) OVER series AS target_date,
    list(vector) OVER (series ROWS 13 PRECEDING) AS x, lead(aqi) OVER series AS y
FROM (SELECT city, obs_date, aqi, list_value(*COLUMNS(* EXCLUDE (city, obs_date))) AS vector FROM given_features)
WINDOW series AS (PARTITION BY city ORDER BY obs_date)
QUALIFY seq_idx >= 0
