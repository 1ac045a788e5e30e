WITH given_rows AS (
    SELECT *, obs_date <= '2025-12-31' AS early FROM ${build_panel} WHERE obs_date BETWEEN '2023-01-01' AND '2026-06-01'
), shares AS (
    SELECT feature, early, v,
        count(v) FILTER (early) OVER up_to / nullif(count(v) FILTER (early) OVER whole, 0) AS history_share,
        count(v) FILTER (NOT early) OVER up_to / nullif(count(v) FILTER (NOT early) OVER whole, 0) AS holdout_share
    FROM ${measure_values}
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, count(v) FILTER (early) AS history_samples, count(v) FILTER (NOT early) AS holdout_samples,
    avg(v) FILTER (early) AS history_mean, avg(v) FILTER (NOT early) AS holdout_mean,
    (holdout_mean - history_mean) / nullif(stddev_pop(v) FILTER (early), 0) AS mean_shift,
    max(abs(history_share - holdout_share)) AS ks
FROM shares
GROUP BY feature
