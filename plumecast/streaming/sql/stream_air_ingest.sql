SELECT * RENAME (readings AS hours) FROM ${fetched_air_days}
