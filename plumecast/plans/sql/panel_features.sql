-- The features of given_panel under given_scaler.
WITH scaled AS (
    SELECT city, obs_date, [
        (v - scale[i].center) / scale[i].spread
        FOR v, i IN [pm25, pm10, o3, so2, no2, co, aqi, temperature, precipitation, wind_speed]
    ] AS z
    FROM (
        SELECT *, (
            SELECT list({'center': center, 'spread': spread} ORDER BY list_position(
                ['pm25', 'pm10', 'o3', 'so2', 'no2', 'co', 'aqi', 'temperature', 'precipitation', 'wind_speed'], feature
            ))
            FROM given_scaler
        ) AS scale
        FROM given_panel
    )
), lagged AS (
    SELECT *, list_reverse(list(z[7]) OVER week) AS past
    FROM scaled
    WINDOW week AS (PARTITION BY city ORDER BY obs_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    city, obs_date,
    coalesce(z[1], 0) AS pm25, coalesce(z[2], 0) AS pm10, coalesce(z[3], 0) AS o3, coalesce(z[4], 0) AS so2,
    coalesce(z[5], 0) AS no2, coalesce(z[6], 0) AS co, coalesce(z[7], 0) AS aqi, coalesce(z[8], 0) AS temperature,
    coalesce(z[9], 0) AS precipitation, coalesce(z[10], 0) AS wind_speed,
    month(obs_date)::INT AS month, day(obs_date)::INT AS day, (isodow(obs_date) - 1)::INT AS day_of_week,
    (month(obs_date) % 12 // 3 + 1)::INT AS season,
    coalesce(past[1], 0) AS aqi_lag_1, coalesce(past[2], 0) AS aqi_lag_2, coalesce(past[3], 0) AS aqi_lag_3,
    coalesce(past[4], 0) AS aqi_lag_4, coalesce(past[5], 0) AS aqi_lag_5, coalesce(past[6], 0) AS aqi_lag_6,
    coalesce(past[7], 0) AS aqi_lag_7,
    coalesce(if(len(past) >= 3, list_avg(past[:3]), NULL), 0) AS aqi_rolling_3,
    coalesce(if(len(past) = 7, list_avg(past), NULL), 0) AS aqi_rolling_7
FROM lagged
