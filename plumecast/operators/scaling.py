"""Z-score standardization using statistics fitted on the training rows and then frozen."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, expr, floor, inline, lit, row_number

from plumecast.columns import CALENDAR_FEATURES, MEASUREMENT_COLUMNS, TRAIN_FRACTION
from plumecast.operators.series import cumulative_window, full_series_window


class Scale(NamedTuple):
    """Parameters for ``scaled = (value - center) / spread``. Both are None if the feature had no training values."""

    center: float | None
    spread: float | None


Scaler = dict[str, Scale]


def mark_training_rows(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Flag the oldest ``floor(train_fraction * n)`` of each city's n rows as ``is_training``."""
    train_size = floor(count("*").over(full_series_window()) * train_fraction)
    return df.withColumn(
        "is_training", row_number().over(cumulative_window()) <= train_size
    )


def compute_scaler_statistics(
    df: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's count, mean and population standard deviation. Constant features get a spread of 1."""
    statistics_sql = ", ".join(
        f"""struct(
            '{name}' AS feature,
            count({name}) AS samples,
            if(min({name}) = max({name}), min({name}), avg({name})) AS center,
            if(min({name}) = max({name}), 1D, stddev_pop({name})) AS spread)"""
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"array({statistics_sql}) AS features"))
        .select(*by, inline("features"))
    )


def compute_training_statistics(
    history: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Compute scaler statistics across all cities, using only training rows to avoid data leakage."""
    return compute_scaler_statistics(
        mark_training_rows(history).filter("is_training"), columns
    )


def scaler_from_statistics(statistics: Iterable[Row]) -> Scaler:
    """Build a scaler from rows of ``feature``, ``center`` and ``spread``."""
    return {row.feature: Scale(row.center, row.spread) for row in statistics}


def fit_scaler(
    history: DataFrame, columns: Sequence[str] = MEASUREMENT_COLUMNS
) -> Scaler:
    """Fit a scaler on the training rows of a panel."""
    return scaler_from_statistics(
        compute_training_statistics(history, columns).collect()
    )


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the scaler's columns with their z-scores. Features without statistics become null."""
    z_scores = {
        name: expr(
            "double(NULL)"
            if center is None
            else f"({name} - {center!r}D) / {spread!r}D"
        )
        for name, (center, spread) in scaler.items()
    }
    return df.withColumns(z_scores)


def standardize_array(
    unscaled: np.ndarray, features: Sequence[str], scaler: Scaler
) -> np.ndarray:
    """Standardize ``features`` along the last axis within a task. Lags and means use the AQI scale; NaN becomes 0."""
    scales = [
        (
            (0, 1)
            if name in CALENDAR_FEATURES
            else scaler[name if name in MEASUREMENT_COLUMNS else "aqi"]
        )
        for name in features
    ]
    center, spread = np.array(scales, unscaled.dtype).T
    return np.nan_to_num((unscaled - center) / spread)


def invert_scaler(scaled: Column, scale: Scale, truncate: bool = False) -> Column:
    """Convert a scaled column back to its original units, optionally truncating toward zero. Values are not clamped."""
    unscaled = scaled * lit(scale.spread) + lit(scale.center)
    return unscaled.cast("int") if truncate else unscaled
