WITH given_features AS ${build_features}
SELECT city, seq_idx::INT AS seq_idx, first_date, target_date, if(seq_idx < m * 4 // 5, 'train', 'val') AS split, x, y
FROM ${feature_windows}
WHERE target_date IS NOT NULL
