"""Column names and modelling constants shared by all jobs."""

DAY_KEY = ("city", "obs_date")
READING_KEY = ("city", "station_id", "ts")

# Concentrations are in µg/m³, except ``co``, which is in mg/m³.
POLLUTANTS = ("pm25", "pm10", "o3", "so2", "no2", "co")
HOURLY_POLLUTANTS = ("pm25", "pm10", "o3", "so2", "no2", "co_ug")
AIR_QUALITY_COLUMNS = (*POLLUTANTS, "aqi")
WEATHER_COLUMNS = ("temperature", "precipitation", "wind_speed")
OBSERVATION_COLUMNS = ("pub_time", "aqi", "category", "primary_pollutant", *POLLUTANTS)

LAGS = (1, 2, 3, 4, 5, 6, 7)
ROLLING_SIZES = (3, 7)
# Number of preceding rows needed to compute a row's features.
LOOK_BACK_ROWS = max(*LAGS, *ROLLING_SIZES)

# Forecaster features, in model input order. Only the measurement columns are scaled.
MEASUREMENT_COLUMNS = (*AIR_QUALITY_COLUMNS, *WEATHER_COLUMNS)
CALENDAR_FEATURES = ("month", "day", "day_of_week", "season")
LAG_FEATURES = tuple(f"aqi_lag_{lag}" for lag in LAGS)
ROLLING_FEATURES = tuple(f"aqi_rolling_{size}" for size in ROLLING_SIZES)
FEATURES = (*MEASUREMENT_COLUMNS, *CALENDAR_FEATURES, *LAG_FEATURES, *ROLLING_FEATURES)

WINDOW_ROWS = 14
TRAIN_FRACTION = 0.8
