SELECT p.*, w.temperature + w.precipitation + w.wind_speed IS NULL AS weather_filled
FROM ${build_panel} AS p LEFT JOIN ${weather_days} AS w USING (city, obs_date)
