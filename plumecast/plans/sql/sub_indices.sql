-- One row per row of given_concentrations and pollutant, with its place in the usual order and its sub-index.
SELECT
    c.*,
    CASE WHEN v IS NOT NULL THEN coalesce((level_hi - level_lo) / (hi - lo) * (v - lo) + level_lo, 500) END AS sub_index
FROM (
    SELECT *, unnest(['pm25', 'pm10', 'o3', 'so2', 'no2', 'co']) AS pollutant, unnest(range(6)) AS place,
        unnest([pm25, pm10, o3, so2, no2, co]) AS v
    FROM given_concentrations
) AS c
LEFT JOIN ${index_segments} AS s ON s.pollutant = c.pollutant AND v <= hi AND (v > lo OR v = 0 AND lo = 0)
