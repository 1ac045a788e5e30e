"""Pairwise correlations, lagged weather correlations and autocorrelation of daily measurements."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, unix_date

from plumecast.columns import AIR_QUALITY_COLUMNS, DAY_KEY, WEATHER_COLUMNS, WINDOW_ROWS
from plumecast.functions.stats import paired_count, pearson
from plumecast.operators.series import cumulative_window
from plumecast.session import create_local_df


def _correlation_aggregates(x: str, y: str) -> tuple[Column, Column]:
    return paired_count(x, y).alias("samples"), pearson(x, y).alias("r")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = AIR_QUALITY_COLUMNS
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of ``columns``, using the rows where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    structs_sql = ", ".join(
        f"struct(double({a}) AS x, double({b}) AS y)" for a, b in pairs
    )
    correlations_df = (
        df.selectExpr(f"posexplode(array({structs_sql})) AS (pair, value)")
        .groupBy("pair")
        .agg(*_correlation_aggregates("value.x", "value.y"))
    )
    cells = [
        (a, b, pairs.index((a, b) if (a, b) in pairs else (b, a)))
        for a, b in product(columns, repeat=2)
    ]
    matrix_df = create_local_df(
        df.sparkSession, cells, "feature_a string, feature_b string, pair int"
    )
    return (
        matrix_df.join(correlations_df, "pair", "left")
        .fillna(0, ["samples"])
        .drop("pair")
    )


def weather_effects(
    daily_df: DataFrame,
    daily_weather_df: DataFrame,
    lag_days: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Correlate each weather column with the AQI ``days_later`` calendar days later, per city."""
    joined_df = daily_df.select(*DAY_KEY, "aqi").join(
        daily_weather_df, list(DAY_KEY), "full"
    )
    day_window = cumulative_window(time="day_no")
    lead_columns = {
        f"aqi_{lag}": F.max("aqi").over(day_window.rangeBetween(lag, lag))
        for lag in lag_days
    }
    stack_args = ", ".join(
        f"'{name}', {lag}, {name}, aqi_{lag}"
        for name, lag in product(WEATHER_COLUMNS, lag_days)
    )
    pairs_df = (
        joined_df.withColumn("day_no", unix_date("obs_date"))
        .withColumns(lead_columns)
        .selectExpr(
            "city",
            "aqi",
            f"stack({len(WEATHER_COLUMNS) * len(lag_days)}, {stack_args}) AS (feature, days_later, x, y)",
        )
    )
    correlations_df = pairs_df.groupBy("city", "feature", "days_later").agg(
        *_correlation_aggregates("x", "y"), count("aqi").alias("n")
    )
    return correlations_df.filter("n > 0").drop("n")


def autocorrelation(
    daily_df: DataFrame, value_col: str = "aqi", max_lag: int = WINDOW_ROWS
) -> DataFrame:
    """Compute the autocorrelation of ``value_col`` per city at lags of 1 to ``max_lag`` rows."""
    window = cumulative_window()
    lagged_df = daily_df.withColumn(
        "earlier",
        array(*[F.lag(value_col, lag).over(window) for lag in range(1, max_lag + 1)]),
    )
    pairs_df = lagged_df.selectExpr(
        "city", value_col, "posexplode(earlier) AS (place, earlier)"
    )
    return pairs_df.groupBy("city", expr("place + 1 AS lag_rows")).agg(
        *_correlation_aggregates(value_col, "earlier")
    )
