SELECT *, 1 + row_number() OVER (PARTITION BY city ORDER BY obs_date DESC)::INT AS sheet_row FROM ${air_days}
