WITH given_features AS ${serving_features}
SELECT city, first_date, last_date, x FROM ${feature_windows} WHERE target_date IS NULL
