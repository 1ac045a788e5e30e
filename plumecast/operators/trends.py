"""Per-city AQI trends, both raw and adjusted for seasonality and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    date_add,
    datediff,
    isnotnull,
    lit,
    pi,
    sin,
    when,
)

from plumecast.columns import DAY_KEY, WEATHER_COLUMNS
from plumecast.operators.series import repartition_by_city, distinct_days
from plumecast.periods import HISTORY

_DAYS_PER_YEAR = 365.25


def compute_adjusted_trends(
    air_df: DataFrame,
    weather_df: DataFrame,
    penalty: float = 1.0,
    min_samples: int = 365,
) -> DataFrame:
    """Estimate each city's AQI change per year, as an unadjusted ``raw_trend`` and an ``adjusted_trend``.

    The adjusted trend is the time coefficient of a ridge regression that also includes annual sine and cosine terms
    and the previous day's weather; ``rmse`` is that model's error. Only days with complete previous-day weather are
    fitted and counted in ``samples``. With fewer than ``min_samples``, both trends and ``rmse`` are null.
    """
    lagged_weather_df = distinct_days(
        weather_df.select(*DAY_KEY, *WEATHER_COLUMNS).withColumn(
            "obs_date", date_add("obs_date", 1)
        )
    )
    daily_df = distinct_days(air_df.select(*DAY_KEY, "aqi")).join(
        lagged_weather_df.dropna(), list(DAY_KEY), "left"
    )
    years = datediff("obs_date", lit(HISTORY.start)) / _DAYS_PER_YEAR
    terms = {
        "t": years,
        "sine": sin(2 * pi() * years),
        "cosine": cos(2 * pi() * years),
        "aqi": col("aqi"),
    }
    features_df = daily_df.withColumns(
        {
            name: when(isnotnull(WEATHER_COLUMNS[0]), term)
            for name, term in terms.items()
        }
    )
    fitted_df = _fit_ridge_by_city(
        repartition_by_city(features_df),
        ("t", "sine", "cosine", *WEATHER_COLUMNS),
        "aqi",
        penalty,
    )
    metric_exprs = {
        "raw_trend": "slope",
        "adjusted_trend": "weights[0]",
        "rmse": "sqrt(greatest(errors, 0) / samples)",
    }
    output_exprs = [
        f"if(samples >= {max(min_samples, 1)}, {expr}, NULL) AS {name}"
        for name, expr in metric_exprs.items()
    ]
    return fitted_df.selectExpr("city", "samples", *output_exprs)


def _fit_ridge_by_city(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, penalty: float
) -> DataFrame:
    """Fit a ridge regression for each city.

    Returns ``samples``, ``weights``, the sum of squared ``errors``, and the first feature's univariate ``slope``.

    Centering the cross products excludes the intercept from the penalty. The resulting matrix is positive definite,
    so Gauss-Jordan elimination needs no pivoting, and each step is a single projection over all cities.
    """
    num_features = len(feature_cols)
    count_expr = f"count({target_col})"

    def build_cross_product(col_a: str, col_b: str) -> str:
        return f"{count_expr} * covar_pop({', '.join(sorted([col_a, col_b]))})"

    matrix_exprs = {
        f"m{row}_{column}": f"{build_cross_product(col_a, col_b)} + {penalty * (row == column)!r}D"
        for row, col_a in enumerate(feature_cols)
        for column, col_b in enumerate([*feature_cols, target_col])
    }
    stat_exprs = {
        "samples": count_expr,
        "spread": build_cross_product(target_col, target_col),
        "slope": f"regr_slope({target_col}, {feature_cols[0]})",
    }
    stat_exprs |= {
        f"b{row}": build_cross_product(name, target_col)
        for row, name in enumerate(feature_cols)
    }
    equations_df = df.groupBy("city").agg(
        *[
            F.expr(f"{expr} AS {name}")
            for name, expr in (stat_exprs | matrix_exprs).items()
        ]
    )
    for pivot in range(num_features):
        ratios = {
            column: f"try_divide(m{pivot}_{column}, m{pivot}_{pivot})"
            for column in range(pivot + 1, num_features + 1)
        }
        elimination_exprs = [
            f"{ratio if row == pivot else f'm{row}_{column} - m{row}_{pivot} * {ratio}'} AS m{row}_{column}"
            for row in range(num_features)
            for column, ratio in ratios.items()
        ]
        equations_df = equations_df.selectExpr("city", *stat_exprs, *elimination_exprs)
    weight_cols = [f"m{row}_{num_features}" for row in range(num_features)]
    explained_ss = " + ".join(
        f"{weight} * (b{row} + {penalty!r}D * {weight})"
        for row, weight in enumerate(weight_cols)
    )
    solution_exprs = [
        f"array({', '.join(weight_cols)}) AS weights",
        f"spread - ({explained_ss}) AS errors",
    ]
    return equations_df.selectExpr("city", "samples", "slope", *solution_exprs)
