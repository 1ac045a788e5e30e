FROM ${rollup_daily_aqi}
