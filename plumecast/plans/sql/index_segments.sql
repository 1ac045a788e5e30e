-- The straight pieces of each pollutant's index scale.
SELECT pollutant, edges[i]::DOUBLE AS lo, edges[i + 1]::DOUBLE AS hi, levels[i]::DOUBLE AS level_lo,
    levels[i + 1]::DOUBLE AS level_hi
FROM (
    SELECT *, [0, 50, 100, 150, 200, 300, 400, 500] AS levels, unnest(range(1, 8)) AS i
    FROM (VALUES
        ('pm25', [0, 35, 75, 115, 150, 250, 350, 500]),
        ('pm10', [0, 50, 150, 250, 350, 420, 500, 600]),
        ('o3', [0, 160, 200, 300, 400, 800, 1000, 1200]),
        ('so2', [0, 50, 150, 475, 800, 1600, 2100, 2620]),
        ('no2', [0, 40, 80, 180, 280, 565, 750, 940]),
        ('co', [0, 2, 4, 14, 24, 36, 48, 60])
    ) AS scales(pollutant, edges)
)
