"""Jobs that build the panel, features, sequences and cross-validation folds from the daily tables."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from plumecast.columns import DAY_KEY, FEATURES, LOOK_BACK_ROWS, WINDOW_ROWS
from plumecast.model.forecaster import CURRENT, load_scaler
from plumecast.operators import features, scaling, sequences
from plumecast.operators.panel import build_full_panel
from plumecast.operators.sequences import FoldPlan, index_sequences
from plumecast.operators.series import (
    repartition_by_city,
    sort_series_for_write,
    filter_by_period,
)
from plumecast.periods import HISTORY, HOLDOUT, Period
from plumecast.plans.deliveries import (
    applied_files,
    merge_new_files,
    filter_by_source_files,
)
from plumecast.plans.inputs import (
    air_days,
    load_history_panel,
    load_isolated_panel,
    load_panel_until,
    load_recent_panel,
    load_full_panel,
)
from plumecast.plans.rolling_panel import RollingPanel, get_earliest_change_dates
from plumecast.session import (
    cached,
    checkpoint_reliably,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
)
from plumecast.sources.daily_stores import SeriesStore, read_days_since
from plumecast.sources.exports import write_table
from plumecast.sources.layouts import daily_layout
from plumecast.sources.store import Store
from plumecast.sources.tables import has_table, read_table, size_tasks_for_tables

log = logging.getLogger(__name__)


def build_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join daily air quality with weather, fill missing weather values, and overwrite the stored panel."""
    if has_table(spark, data_dir, "daily_weather"):
        panel = load_full_panel(spark, data_dir)
    else:
        log.warning(
            "%s has no weather table, so the panel gets the air columns only", data_dir
        )
        panel = air_days(spark, data_dir)
    return write_table(
        sort_series_for_write(panel), f"{resolve_output_dir(spark, output_dir)}/panel"
    ).read()


def _save_scaler(history: DataFrame, output_dir: str) -> DataFrame:
    return write_table(
        scaling.compute_training_statistics(history), f"{output_dir}/scaler"
    ).read()


def fit_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HISTORY,
) -> DataFrame:
    """Fit the scaler on the oldest 80% of each city's history and save its statistics."""
    return _save_scaler(
        load_history_panel(spark, data_dir, period),
        resolve_output_dir(spark, output_dir),
    )


def build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HISTORY,
) -> DataFrame:
    """Build the 23 features for the history period and save them with the feature order and fitted scaler."""
    output_root = resolve_output_dir(spark, output_dir)
    feature_order = create_local_df(
        spark, enumerate(FEATURES), "position int, feature string"
    )
    with cached(load_history_panel(spark, data_dir, period)) as history:
        scaler = scaling.scaler_from_statistics(
            _save_scaler(history, output_root).collect()
        )
        store, _ = run_concurrently(
            spark,
            lambda: write_table(
                sort_series_for_write(features.build_features(history, scaler)),
                f"{output_root}/features",
            ),
            lambda: write_table(feature_order, f"{output_root}/feature_order"),
        )
    return store.read().drop("observed_aqi")


def load_saved_features(
    spark: SparkSession, features_dir: str
) -> tuple[DataFrame, scaling.Scaler]:
    """Load the feature table and scaler that ``build_features`` saved in ``features_dir``."""
    scaler = scaling.scaler_from_statistics(
        Store(spark, f"{features_dir}/scaler").read().collect()
    )
    return Store(spark, f"{features_dir}/features").read(), scaler


def holdout_features(
    spark: SparkSession, data_dir: str, period: Period = HOLDOUT, model: str = CURRENT
) -> DataFrame:
    """Build holdout features with a saved model's scaler, using no data from before the period."""
    scaler = load_scaler(spark, data_dir, model)
    return features.build_features(
        load_isolated_panel(spark, data_dir, period), scaler
    ).drop("observed_aqi")


def get_serving_features_dir(output_dir: str, scaler: scaling.Scaler) -> str:
    """Return the feature directory for a scaler. Changing the scaler affects every row, so each has its own table."""
    return f"{output_dir}/serving/{hashlib.sha256(repr(sorted(scaler.items())).encode()).hexdigest()[:16]}"


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT,
) -> DataFrame:
    """Incrementally update a model's stored features from the delivered files and return the changed rows.

    Each city with rows in an unprocessed file is recomputed from its earliest affected date, and only changed rows
    are upserted. These include later rows whose lags, rolling means or forward-filled weather changed. The first run
    bootstraps the table from ``daily_air``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    scaler = load_scaler(spark, data_dir, model)
    serving_dir = get_serving_features_dir(output_root, scaler)
    store = SeriesStore(spark, f"{serving_dir}/features")
    processed_files_store = Store(
        spark, f"{serving_dir}/reflected_files", daily_layout("landed_at")
    )

    def bootstrap_features() -> None:
        if not store.exists:
            air, weather = (
                read_table(spark, data_dir, name)
                for name in ("daily_air", "daily_weather")
            )
            store.replace(
                features.build_features(build_full_panel(air, weather), scaler).drop(
                    "observed_aqi"
                )
            )

    with size_tasks_for_tables(
        spark, data_dir, "daily_air", "daily_weather", "daily_files"
    ):
        daily_air, _ = run_concurrently(
            spark,
            lambda: merge_new_files(spark, data_dir, output_root),
            bootstrap_features,
        )
        new_files = applied_files(spark, output_root).read()
        if processed_files_store.exists:
            new_files = new_files.join(
                processed_files_store.read(), "file_id", "left_anti"
            )
        with cached(
            get_earliest_change_dates(filter_by_source_files(daily_air, new_files))
        ) as start_dates:
            panel = RollingPanel(spark, f"{serving_dir}/panel")
            panel.follow(
                daily_air, read_table(spark, data_dir, "daily_weather"), start_dates
            )
            affected_rows = repartition_by_city(
                panel.with_lead_in(start_dates, LOOK_BACK_ROWS)
            )
            recomputed = features.build_features(
                affected_rows, scaler, keep=["since"]
            ).filter("obs_date >= since")
            changed_rows = features.find_changed_features(
                recomputed, repartition_by_city(read_days_since(store, start_dates))
            )
            saved_changes = write_table(changed_rows, f"{serving_dir}/changes").read()
        store.upsert(saved_changes.drop("change_kind"), DAY_KEY)
    processed_files_store.merge(
        new_files.select("file_id", "landed_at"), ["file_id"], DataFrame.distinct
    )
    return saved_changes


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    history: Period = HISTORY,
    holdout: Period = HOLDOUT,
) -> DataFrame:
    """Compute drift between the history and holdout periods for each of the ten measurement columns."""
    return features.feature_drift(
        load_panel_until(spark, data_dir, max(history.end, holdout.end)),
        history,
        holdout,
    )


def select_best_features(
    spark: SparkSession, data_dir: str, period: Period = HISTORY, count: int = 10
) -> DataFrame:
    """Select the top ``count`` features by F-statistic against AQI on the training rows."""
    with cached(load_history_panel(spark, data_dir, period)) as history:
        feature_rows = scaling.mark_training_rows(features.build_features(history))
        return checkpoint_reliably(
            features.select_k_best(feature_rows.filter("is_training"), k=count)
        )


def sliding_sequences(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY,
    steps: int = WINDOW_ROWS,
) -> DataFrame:
    """Build sliding-window sequences per city, with next-row targets and a chronological train/validation split."""
    return sequences.sliding_sequences(
        features.build_features(load_history_panel(spark, data_dir, period)), steps
    )


def latest_window(
    spark: SparkSession, data_dir: str, model: str = CURRENT, steps: int = WINDOW_ROWS
) -> DataFrame:
    """Return the input window for each city's next forecast, scaled with a saved model's scaler."""
    scaler = load_scaler(spark, data_dir, model)
    panel = load_recent_panel(spark, data_dir, steps)
    return sequences.latest_window(
        features.build_recent_features(panel, scaler, steps), steps
    )


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY,
    steps: int = WINDOW_ROWS,
    folds: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Build expanding-window cross-validation folds for each city."""
    day_keys = filter_by_period(air_days(spark, data_dir), period).select(*DAY_KEY)
    return sequences.build_walk_forward_folds(index_sequences(day_keys, steps), folds)


def fold_scalers(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY,
    steps: int = WINDOW_ROWS,
    folds: FoldPlan = FoldPlan(),
) -> DataFrame:
    """Fit a scaler for each fold on that fold's training rows only, to prevent data leakage."""
    training_rows = sequences.get_fold_training_rows(
        index_sequences(load_history_panel(spark, data_dir, period), steps), folds
    )
    return scaling.compute_scaler_statistics(training_rows, by=["fold"])
