WITH given_rows AS ${history_panel}
SELECT feature, count(t) AS samples, avg(t) AS center, if(min(t) = max(t), 1, stddev_pop(t)) AS spread
FROM (SELECT feature, if(row_no <= n * 4 // 5, v, NULL) AS t FROM ${measure_values})
GROUP BY ALL
