"""Feature engineering. Lags and rolling means count rows, not days, and never use future rows or other cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    struct,
)

from plumecast.columns import (
    CALENDAR_FEATURES,
    DAY_KEY,
    FEATURES,
    LAGS,
    LOOK_BACK_ROWS,
    MEASUREMENT_COLUMNS,
    ROLLING_SIZES,
)
from plumecast.functions.dates import calendar_columns
from plumecast.functions.stats import pearson
from plumecast.operators.running import assign_range_slices, with_running_totals
from plumecast.operators.scaling import Scaler, apply_scaler, fit_scaler
from plumecast.operators.series import (
    cumulative_window,
    newest_rows,
    recent_rows,
    full_series_window,
)
from plumecast.periods import Period
from plumecast.session import create_local_df
from plumecast.sources.tables import require_columns


def add_calendar_features(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add month, day, weekday and season columns."""
    return df.withColumns(calendar_columns(date_col))


def add_lag_features(
    df: DataFrame,
    value_col: str = "aqi",
    lags: Sequence[int] = LAGS,
    key: str = "city",
    time: str = "obs_date",
) -> DataFrame:
    """Add ``<value_col>_lag_<k>``: the value k rows earlier."""
    window = cumulative_window(key, time)
    column = col(value_col)
    return df.withColumns(
        {f"{value_col}_lag_{lag}": F.lag(column, lag).over(window) for lag in lags}
    )


def add_rolling_means(
    df: DataFrame,
    value_col: str = "aqi",
    sizes: Sequence[int] = ROLLING_SIZES,
    key: str = "city",
    time: str = "obs_date",
) -> DataFrame:
    """Add ``<value_col>_rolling_<k>``: the mean of the k preceding rows, or null if any of them is missing."""
    window = cumulative_window(key, time)
    column = col(value_col)
    lag_columns = {
        f"_earlier_{lag}": F.lag(column, lag).over(window)
        for lag in range(1, max(sizes) + 1)
    }
    mean_columns = {
        f"{value_col}_rolling_{size}": expr(
            f"({' + '.join(list(lag_columns)[:size])}) / {size}"
        )
        for size in sizes
    }
    return df.withColumns(lag_columns).withColumns(mean_columns).drop(*lag_columns)


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0, which for scaled columns is equivalent to imputing the training mean."""
    return df.withColumns({name: expr(f"coalesce({name}, 0)") for name in columns})


def assemble_features(
    columns: Sequence[str] = FEATURES, element_type: str = "double"
) -> Column:
    """Combine ``columns`` into a single array column, in the given order."""
    return expr(f"cast(array({', '.join(columns)}) AS array<{element_type}>)")


def build_features(
    panel: DataFrame, scaler: Scaler | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the 23 non-null features for each panel row, plus the unscaled AQI as ``observed_aqi``.

    If no ``scaler`` is given, one is fitted on the panel's training rows. The ``keep`` columns are passed through.
    """
    require_columns(panel, (*DAY_KEY, *MEASUREMENT_COLUMNS), "the panel")
    scaler = scaler or fit_scaler(panel)
    scaled_df = apply_scaler(
        panel.withColumn("observed_aqi", col("aqi")),
        {name: scaler[name] for name in MEASUREMENT_COLUMNS},
    )
    filled_df = fill_nulls_with_zero(
        add_rolling_means(add_lag_features(scaled_df)),
        [name for name in FEATURES if name not in CALENDAR_FEATURES],
    )
    return add_calendar_features(filled_df).selectExpr(
        *DAY_KEY, *FEATURES, "observed_aqi", *keep
    )


def build_unscaled_features(panel: DataFrame) -> DataFrame:
    """Build the features without scaling or null imputation, for models that each apply their own scaler."""
    require_columns(panel, (*DAY_KEY, *MEASUREMENT_COLUMNS), "the panel")
    return add_calendar_features(add_rolling_means(add_lag_features(panel))).selectExpr(
        *DAY_KEY, *FEATURES, "aqi AS observed_aqi"
    )


def build_recent_features(
    panel: DataFrame, scaler: Scaler, steps: int, with_history: bool = False
) -> DataFrame:
    """Build features for only the latest ``steps`` rows of each city, optionally with its ``history`` column."""
    select_tail, keep = (
        (recent_rows, ["history"]) if with_history else (newest_rows, [])
    )
    features_df = build_features(
        select_tail(panel, steps + LOOK_BACK_ROWS), scaler, keep
    )
    rows_from_end = count("*").over(full_series_window()) - row_number().over(
        cumulative_window()
    )
    return (
        features_df.withColumn("later_rows", rows_from_end)
        .filter(col("later_rows") < steps)
        .drop("later_rows")
    )


def find_changed_features(
    new_df: DataFrame, old_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return the rows of ``new_df`` that are missing from ``old_df`` (``added``) or differ in any feature (``changed``).

    Rows are matched with a per-city window, so inputs already partitioned by city are not shuffled again.
    """
    tagged_dfs = [
        df.select(*DAY_KEY, *FEATURES, lit(is_new).alias("is_new"))
        for is_new, df in enumerate((old_df, new_df))
    ]
    previous_row = F.lag(struct("obs_date", *FEATURES)).over(
        Window.partitionBy("city").orderBy("obs_date", "is_new")
    )
    paired_df = (
        DataFrame.union(*tagged_dfs)
        .withColumn("previous", previous_row)
        .filter("is_new = 1")
    )
    matched_df = paired_df.withColumn(
        "old", expr("if(previous.obs_date = obs_date, previous, NULL)")
    )
    abs_diffs_sql = ", ".join(f"abs({name} - old.{name})" for name in FEATURES)
    changed_df = matched_df.filter(
        f"old IS NULL OR greatest({abs_diffs_sql}) > {tolerance}"
    )
    return changed_df.selectExpr(
        *DAY_KEY, *FEATURES, "if(old IS NULL, 'added', 'changed') AS change_kind"
    )


def select_k_best(
    df: DataFrame, target: str = "aqi", columns: Sequence[str] = FEATURES, k: int = 10
) -> DataFrame:
    """Select the ``k`` columns with the highest univariate F statistic against ``target``.

    Constant columns are excluded, ties are broken by column order, and ``f_score`` is null for a perfect correlation.
    """
    candidates = [name for name in columns if name != target]
    scores_df = (
        df.select(
            target, posexplode(assemble_features(candidates)).alias("place", "value")
        )
        .groupBy("place")
        .agg(pearson("value", target).alias("r"), expr("count(*) AS n"))
        .filter("n >= 3 AND r IS NOT NULL")
    )
    # Round to 12 decimals so that floating-point summation order cannot break ties between equal correlations.
    sort_keys = [expr("round(r * r, 12)").desc(), col("place")]
    top_k_df = scores_df.orderBy(*sort_keys).limit(k)
    return top_k_df.select(
        get(lit(candidates), "place").alias("feature"),
        row_number().over(Window.orderBy(*sort_keys)).alias("feature_rank"),
        "r",
        expr(
            "if(round(r * r, 14) < 1, r * r / (1 - r * r) * (n - 2), NULL) AS f_score"
        ),
    )


def feature_drift(
    panel: DataFrame,
    history: Period,
    holdout: Period,
    columns: Sequence[str] = MEASUREMENT_COLUMNS,
) -> DataFrame:
    """Measure each column's drift between two periods by standardised mean shift and exact Kolmogorov-Smirnov statistic.

    The panel is scanned once to count each distinct value per period; all statistics are derived from those counts.
    """
    values_df = panel.filter(history.holds() | holdout.holds()).select(
        "obs_date", posexplode(assemble_features(columns)).alias("column", "value")
    )
    counts_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("column", "value")
        .agg(
            count_if(history.holds()).alias("before"),
            count_if(holdout.holds()).alias("after"),
        )
    )
    counts_df = assign_range_slices(counts_df, ("column", "value"))
    totals_df = counts_df.groupBy("column").agg(
        expr("sum(before) AS history_samples"),
        expr("sum(after) AS holdout_samples"),
        expr("try_divide(sum(value * before), sum(before)) AS history_mean"),
        expr("try_divide(sum(value * after), sum(after)) AS holdout_mean"),
    )
    cumulative_counts = {"before_so_far": col("before"), "after_so_far": col("after")}
    stddev_sql = (
        "sqrt(try_divide(sum(before * pow(value - history_mean, 2)), history_samples))"
    )
    cdf_diff_sql = "try_divide(before_so_far, history_samples) - try_divide(after_so_far, holdout_samples)"
    drift_df = (
        with_running_totals(counts_df, ["value"], cumulative_counts, by=["column"])
        .join(broadcast(totals_df), "column")  # Safe to broadcast: one row per column.
        .groupBy(*totals_df.columns)
        .agg(
            expr(f"if(count_if(before > 0) > 1, {stddev_sql}, NULL) AS deviation"),
            expr(f"max(abs({cdf_diff_sql})) AS ks"),
        )
    )
    feature_names_df = create_local_df(
        panel.sparkSession, enumerate(columns), "column int, feature string"
    )
    return (
        feature_names_df.join(drift_df, "column", "left")
        .fillna(0, ["history_samples", "holdout_samples"])
        .withColumn(
            "mean_shift", expr("try_divide(holdout_mean - history_mean, deviation)")
        )
        .select("feature", *totals_df.columns[1:], "mean_shift", "ks")
    )
