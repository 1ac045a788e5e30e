"""Forecast the days following each city's latest observation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, lit, posexplode

from plumecast.columns import (
    CALENDAR_FEATURES,
    FEATURES,
    LAG_FEATURES,
    ROLLING_FEATURES,
    ROLLING_SIZES,
)
from plumecast.functions.aqi import aqi_band, band_style
from plumecast.functions.dates import calendar_columns
from plumecast.functions.vectors import attention_pool
from plumecast.model.forecaster import Forecaster
from plumecast.model.network import ForwardPass
from plumecast.model.scoring import vectors_to_matrix, map_windows, score_sequences
from plumecast.operators.scaling import invert_scaler
from plumecast.operators.series import collect_history, join_city_attributes
from plumecast.operators.sketches import quantiles
from plumecast.session import checkpoint_reliably


def _last_window_bounds() -> dict[str, Column]:
    return {"start": col("sequences"), "stop": expr("sequences + 1")}


def _get_feature_indices(names: tuple[str, ...]) -> list[int]:
    return [FEATURES.index(name) for name in names]


def forecast_next_day(
    indexed_df: DataFrame, model: Forecaster, *keep_cols: str
) -> DataFrame:
    """Return the next day's ``predicted`` AQI and its truncated ``forecast`` for every city with a full window."""
    scored = score_sequences(
        indexed_df,
        model,
        keep=("city", "obs_date", *keep_cols),
        **_last_window_bounds(),
    )
    date_expr = "date_add(obs_date, 1) AS forecast_date"
    forecast_expr = "int(predicted) AS forecast"
    return scored.selectExpr("city", date_expr, "predicted", forecast_expr, *keep_cols)


def forecast_bundle(
    forecasts: DataFrame, daily_df: DataFrame, value_col: str = "aqi"
) -> DataFrame:
    """Join each city's forecast with its full ``history`` of ``value_col``."""
    bundle = forecasts.join(collect_history(daily_df, value_col), "city")
    return bundle.select("city", "forecast_date", "predicted", "forecast", "history")


def append_forecast_to_history(daily_df: DataFrame, forecasts: DataFrame) -> DataFrame:
    """For each city with a forecast, return its history followed by the forecast, as points numbered from 0."""
    series = daily_df.groupBy("city").agg(
        expr("sort_array(collect_list(struct(obs_date, aqi))) AS history")
    )
    points_expr = (
        "array_append(history, struct(forecast_date AS obs_date, forecast AS aqi))"
    )
    joined = forecasts.join(series, "city")
    exploded = joined.selectExpr(
        "city",
        "size(history) AS days",
        f"posexplode({points_expr}) AS (point_no, point)",
    )
    kind_expr = "if(point_no = days, 'forecast', 'history') AS kind"
    return exploded.selectExpr(
        "city", "point_no", "point.obs_date", kind_expr, "point.aqi"
    )


def forecast_map(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the forecasts for ``cities`` with the AQI band, label and colour used on the map."""
    enriched = join_city_attributes(forecasts, cities, "ordinal", "province")
    points = enriched.select("city", "ordinal", "province", "forecast_date", "forecast")
    return points.withColumn("band", aqi_band(col("forecast"))).withColumns(
        band_style(col("band"))
    )


def forecast_days_ahead(
    indexed_df: DataFrame, model: Forecaster, horizons: int = 7
) -> DataFrame:
    """Forecast ``horizons`` days recursively, feeding each prediction back as the next row's AQI.

    Each new row carries forward the last observed pollutants and weather, with calendar features for its own date and
    lags that include earlier predictions. All horizons for a city are computed in one task, avoiding a job per horizon.
    """
    if model.steps < len(LAG_FEATURES):
        raise ValueError(
            f"forecasting ahead needs windows of at least {len(LAG_FEATURES)} rows"
        )
    tensors = model.tensors
    input_idx = _get_feature_indices(model.features)
    (aqi_idx,), lag_idx, rolling_idx, calendar_idx = map(
        _get_feature_indices,
        (("aqi",), LAG_FEATURES, ROLLING_FEATURES, CALENDAR_FEATURES),
    )

    def predict_recursively(windows: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        outputs = []
        for next_calendar in vectors_to_matrix(batch["calendar"]).T.reshape(
            horizons, len(calendar_idx), -1
        ):
            outputs.append(ForwardPass(tensors, windows[:, input_idx]).output)
            next_row = windows[-1].copy()
            next_row[lag_idx] = windows[-1, [aqi_idx, *lag_idx[:-1]]]
            next_row[rolling_idx] = [
                next_row[lag_idx[:size]].mean(axis=0) for size in ROLLING_SIZES
            ]
            next_row[aqi_idx], next_row[calendar_idx] = outputs[-1], next_calendar
            windows = np.concatenate([windows[1:], next_row[None]])
        return np.array(outputs)

    calendars = [
        calendar_columns(f"date_add(obs_date, {horizon})")
        for horizon in range(1, horizons + 1)
    ]
    input_df = indexed_df.withColumn(
        "calendar",
        array(
            *[calendar[name] for calendar in calendars for name in CALENDAR_FEATURES]
        ),
    )
    predictions = map_windows(
        input_df,
        FEATURES,
        model.steps,
        predict_recursively,
        ("city", "obs_date", "calendar"),
        **_last_window_bounds(),
    )
    return predictions.select(
        "city", "obs_date", posexplode("outputs").alias("place", "output")
    ).select(
        "city",
        expr("place + 1 AS horizon"),
        expr("date_add(obs_date, place + 1) AS forecast_date"),
        invert_scaler(col("output"), model.aqi_scale).alias("predicted"),
        invert_scaler(col("output"), model.aqi_scale, truncate=True).alias("forecast"),
    )


def forecast_intervals(
    indexed_df: DataFrame, model: Forecaster, coverage: float = 0.9
) -> DataFrame:
    """Return next-day forecasts with prediction intervals spanning ``coverage`` of past residuals in the same band."""
    scored = score_sequences(
        indexed_df, model, stop=expr("sequences + 1"), keep=("city", "actual")
    )
    banded = checkpoint_reliably(
        scored.withColumn("band", aqi_band(expr("int(predicted)")))
    )
    offsets = quantiles(
        "actual - predicted", [(1 - coverage) / 2, (1 + coverage) / 2]
    ).alias("offsets")
    residual_stats = banded.groupBy("band").agg(
        expr("count(actual) AS samples"), offsets
    )
    forecasts = banded.filter("actual IS NULL").join(
        broadcast(residual_stats), "band"
    )  # Small: one row per band.
    bounds = [
        "predicted + offsets[0] AS lower_aqi",
        "predicted + offsets[1] AS upper_aqi",
    ]
    return forecasts.selectExpr("city", "predicted", "band", "samples", *bounds)


def forecast_attention(indexed_df: DataFrame, model: Forecaster) -> DataFrame:
    """Return the attention ``weights`` over the input rows and the pooled ``context`` of each city's next forecast."""
    tensors = model.tensors
    hidden_size = model.hidden_size

    def compute_hidden_states(windows: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        return ForwardPass(tensors, windows).states.reshape(-1, windows.shape[-1])

    flat_states = map_windows(
        indexed_df,
        model.features,
        model.steps,
        compute_hidden_states,
        ("city", "obs_date"),
        **_last_window_bounds(),
    )
    states = expr(
        f"transform(sequence(0, {model.steps - 1}), step -> slice(outputs, step * {hidden_size} + 1, {hidden_size}))"
    )
    pooled = flat_states.withColumn(
        "pooled", attention_pool(states, lit(tensors["attention"]))
    )
    return pooled.selectExpr(
        "city", "date_add(obs_date, 1) AS forecast_date", "pooled.*"
    )
