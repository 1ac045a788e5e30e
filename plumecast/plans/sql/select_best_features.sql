WITH training AS (
    SELECT COLUMNS(* EXCLUDE (city, obs_date))::DOUBLE
    FROM ${build_features}
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY obs_date) <= count(*) OVER (PARTITION BY city) * 4 // 5
), scores AS (
    SELECT feature, corr(v, aqi) AS r, count(*) AS n, list_position([
        'pm25', 'pm10', 'o3', 'so2', 'no2', 'co', 'temperature', 'precipitation', 'wind_speed', 'month', 'day',
        'day_of_week', 'season'
    ], feature) AS place
    FROM (UNPIVOT training ON COLUMNS(* EXCLUDE (aqi)) INTO NAME feature VALUE v)
    GROUP BY feature
    HAVING n >= 3 AND min(v) < max(v) AND min(aqi) < max(aqi)
)
SELECT feature, row_number() OVER (ORDER BY r * r DESC, place NULLS LAST, feature)::INT AS feature_rank, r,
    r * r / nullif(1 - r * r, 0) * (n - 2) AS f_score
FROM scores
QUALIFY feature_rank <= 10
