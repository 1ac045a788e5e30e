WITH series AS (
    SELECT city, list(obs_date ORDER BY obs_date) AS dates, count(*) - 14 AS m, greatest(1, m // 10) AS size
    FROM ${air_days}
    WHERE obs_date BETWEEN '2023-01-01' AND '2025-12-31'
    GROUP BY city
    HAVING m >= 2
)
SELECT city, ((train_end - m // 2) // size + 1)::INT AS fold, train_end::INT AS train_end,
    (train_end + size)::INT AS val_end, dates[train_end + 15] AS val_first_date,
    dates[train_end + size + 14] AS val_last_date
FROM (SELECT *, unnest(generate_series(m // 2, m - size, size)) AS train_end FROM series)
