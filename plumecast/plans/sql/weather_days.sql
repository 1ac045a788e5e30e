-- The stored weather rows, each once, with NaN and infinities as null.
SELECT DISTINCT
    city,
    obs_date,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(precipitation), precipitation, NULL) AS precipitation,
    if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed
FROM daily_weather
