WITH given_concentrations AS ${air_days}
SELECT city, obs_date, scores[1] AS pm25_index, scores[2] AS pm10_index, scores[3] AS o3_index, scores[4] AS so2_index,
    scores[5] AS no2_index, scores[6] AS co_index, dominant
FROM (
    SELECT city, obs_date, list(sub_index ORDER BY place) AS scores,
        first(pollutant ORDER BY sub_index DESC, place) FILTER (sub_index IS NOT NULL) AS dominant
    FROM ${sub_indices}
    GROUP BY ALL
)
