"""End-to-end pipeline: ingest raw responses, train a model and publish forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from plumecast.columns import WINDOW_ROWS
from plumecast.functions.aqi import aqi_band
from plumecast.model.forecaster import CURRENT, UNTRAINED, Forecaster
from plumecast.model.settings import COMPACT, FULL, TrainingSettings
from plumecast.model.training import train_forecasters
from plumecast.operators.panel import build_panel
from plumecast.operators.series import repartition_by_city, sort_series_for_write
from plumecast.periods import HISTORY, HOLDOUT, WEATHER_COVERAGE, Period
from plumecast.plans.evaluation import write_holdout_scores
from plumecast.plans.explore import write_exploration
from plumecast.plans.forecast import write_forecast_map
from plumecast.plans.ingest import ingest_air_holdout, ingest_new_cities, ingest_weather
from plumecast.plans.training import (
    TrainingRun,
    publish_fit,
    split_candidate,
    training_data,
)
from plumecast.session import resolve_output_dir, run_concurrently, create_local_df
from plumecast.sources.exports import write_json_table, write_table
from plumecast.sources.tables import read_table

log = logging.getLogger(__name__)

_SUMMARY_COLUMN_TYPES = {
    "train_sequences": "bigint",
    "val_sequences": "bigint",
    "holdout_sequences": "bigint",
    "final_loss": "double",
    "val_mse": "double",
    "val_r2": "double",
    "holdout_mse": "double",
    "holdout_r2": "double",
    "holdout_error": "string",
}
_FORECAST_SUMMARY_COLUMNS = (
    "train_sequences",
    "val_sequences",
    "holdout_sequences",
    "val_mse",
    "holdout_mse",
)


def _compute_holdout_metrics(
    data_dir: str,
    weather_df: DataFrame,
    model: Forecaster,
    output_dir: str,
    period: Period,
) -> dict:
    """Compute the summary's holdout metrics. Forecasts do not depend on them, so failures are reported, not raised."""
    try:
        air_df = ingest_air_holdout(
            weather_df.sparkSession, data_dir, output_dir, period
        )
        (metrics,) = write_holdout_scores(
            build_panel(air_df, weather_df), model, output_dir
        ).collect()
    except Exception as error:
        log.exception("the holdout stage failed")
        return {
            "holdout_sequences": 0,
            "holdout_error": f"{type(error).__name__}: {error}",
        }
    return {
        "holdout_sequences": metrics.sequences,
        "holdout_mse": metrics.mse,
        "holdout_r2": metrics.r2,
    }


def _get_training_metrics(run: TrainingRun) -> dict:
    (metrics,) = run.metrics.collect()
    return {
        "train_sequences": run.fit.train_sequences,
        "val_sequences": run.fit.val_sequences,
        "final_loss": run.fit.epochs[-1].train_loss if run.fit.epochs else None,
        "val_mse": metrics.mse,
        "val_r2": metrics.r2,
    }


def _train_and_evaluate(
    data_dir: str,
    air_df: DataFrame,
    weather_df: DataFrame,
    output_dir: str,
    holdout: Period,
    settings: TrainingSettings,
) -> tuple[DataFrame, dict]:
    """Train and evaluate a model on the daily tables, and return the saved forecast bundle and summary metrics."""
    spark = air_df.sparkSession
    candidates = [split_candidate(WINDOW_ROWS)]
    panel_df = write_table(
        sort_series_for_write(build_panel(air_df, weather_df)), f"{output_dir}/panel"
    ).read()
    with training_data(repartition_by_city(panel_df), WINDOW_ROWS) as (
        indexed_df,
        scaler,
    ):
        (fit,) = train_forecasters(
            indexed_df, scaler, candidates, settings, f"{output_dir}/training_state"
        )
        if not fit.train_sequences:
            log.warning(
                "the history gives no training sequence, so the forecasts come from untrained weights"
            )
        run, holdout_metrics = run_concurrently(
            spark,
            lambda: publish_fit(
                indexed_df,
                fit,
                output_dir,
                CURRENT if fit.train_sequences else UNTRAINED,
            ),
            lambda: _compute_holdout_metrics(
                data_dir, weather_df, fit.model, output_dir, holdout
            ),
        )
    return run.bundle, _get_training_metrics(run) | holdout_metrics


def end_to_end_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: Period = HISTORY,
    holdout: Period = HOLDOUT,
    weather_period: Period = WEATHER_COVERAGE,
    settings: TrainingSettings = FULL,
) -> DataFrame:
    """Ingest, merge, explore, train, forecast, publish and evaluate; return forecasts with AQI bands and run metrics.

    Restarting with the same output directory skips stored cities and completed epochs. If the history is too short to
    train on, the forecasts use newly initialized weights, which are saved as ``untrained``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cities_df = read_table(spark, data_dir, "cities")
    responses_df = read_table(spark, data_dir, "air_responses")
    air_df, weather_df = run_concurrently(
        spark,
        lambda: ingest_new_cities(responses_df, cities_df, output_path, history).read(),
        lambda: ingest_weather(spark, data_dir, output_path, weather_period),
    )
    (bundle_df, metrics), _ = run_concurrently(
        spark,
        lambda: _train_and_evaluate(
            data_dir, air_df, weather_df, output_path, holdout, settings
        ),
        lambda: write_exploration(air_df, cities_df, output_path),
    )
    write_forecast_map(cities_df, output_path, output_path)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUMMARY_COLUMN_TYPES.items()
    )
    write_json_table(
        create_local_df(spark, [list(map(metrics.get, _SUMMARY_COLUMN_TYPES))], schema),
        f"{output_path}/summary",
    )
    return bundle_df.select(
        "city",
        expr("bigint(size(history)) AS history_days"),
        expr("element_at(history, -1) AS last_aqi"),
        "forecast_date",
        "forecast",
        aqi_band(col("forecast")).alias("band"),
        *[
            lit(metrics.get(name)).cast(_SUMMARY_COLUMN_TYPES[name]).alias(name)
            for name in _FORECAST_SUMMARY_COLUMNS
        ],
    )


def compact_end_to_end_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``end_to_end_forecast`` with the compact network."""
    return end_to_end_forecast(spark, data_dir, output_dir, settings=COMPACT)
