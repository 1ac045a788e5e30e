WITH given_rows AS (FROM ${history_panel} JOIN ${walk_forward_folds} USING (city) WHERE row_no <= train_end + 14)
SELECT fold, feature, count(v) AS samples, avg(v) AS center, if(min(v) = max(v), 1, stddev_pop(v)) AS spread
FROM ${measure_values}
GROUP BY ALL
