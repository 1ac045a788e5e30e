"""Evaluation of saved models on validation and holdout data, against each other and against baselines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit, sqrt

from plumecast.columns import TRAIN_FRACTION
from plumecast.model import scoring
from plumecast.model.forecaster import (
    CANDIDATE,
    CURRENT,
    Forecaster,
    load_model,
    list_model_names,
)
from plumecast.operators import metrics
from plumecast.operators.sequences import sequence_split
from plumecast.operators.series import filter_by_period, full_series_window
from plumecast.periods import HISTORY, HOLDOUT, Period
from plumecast.plans.forecast import load_full_inputs_and_model
from plumecast.plans.inputs import (
    air_days,
    load_history_panel,
    load_isolated_panel,
    load_panel_until,
)
from plumecast.session import (
    cached,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
)
from plumecast.sources.exports import write_table
from plumecast.sources.tables import read_table

_REPORT_SCHEMA = (
    "model_name string, train_sequences bigint, val_sequences bigint, holdout_sequences bigint, "
    "train_loss double, val_loss double, val_mse double, val_r2 double, holdout_mse double, holdout_r2 double"
)


def _score_panel(panel_df: DataFrame, forecaster: Forecaster) -> DataFrame:
    return scoring.score_sequences(
        scoring.build_model_inputs(panel_df, forecaster), forecaster
    )


def score_sequences(
    spark: SparkSession, data_dir: str, model: str = CURRENT
) -> DataFrame:
    """Score every window of every city with a saved model, and return actual and predicted AQI."""
    return scoring.score_sequences(
        *load_full_inputs_and_model(spark, data_dir, model),
        keep=("city", "target_date", "actual"),
    )


def attention_profile(
    spark: SparkSession, data_dir: str, model: str = CURRENT
) -> DataFrame:
    """Summarize a model's attention weights over its input days, by season."""
    return scoring.compute_attention_profile(
        *load_full_inputs_and_model(spark, data_dir, model)
    )


def band_confusion(
    spark: SparkSession, data_dir: str, model: str = CURRENT
) -> DataFrame:
    """Compute the confusion matrix of AQI bands, and measure how much polluted days are underestimated."""
    return metrics.band_confusion(
        scoring.score_sequences(
            *load_full_inputs_and_model(spark, data_dir, model), keep=["actual"]
        )
    )


def validation_metrics(
    spark: SparkSession, data_dir: str, period: Period = HISTORY, model: str = CURRENT
) -> DataFrame:
    """Compute a saved model's per-city MSE, R-squared and loss on the history's validation split, in scaled units."""
    forecaster = load_model(spark, data_dir, model)
    inputs_df = scoring.build_model_inputs(
        load_panel_until(spark, data_dir, period.end), forecaster
    )
    # Rows before the period supply lag features but do not count toward the train/validation split.
    inputs_df = inputs_df.withColumn(
        "earlier", count_if(~period.holds()).over(full_series_window())
    )
    val_start = expr(
        f"earlier + floor({TRAIN_FRACTION}D * greatest(0, sequences - earlier))"
    )
    scored_df = scoring.score_sequences(inputs_df, forecaster, val_start)
    city_metrics_df = metrics.grouped_metrics(
        scored_df, ["city"], unit=forecaster.aqi_scale.spread
    )
    return city_metrics_df.select("city", "samples", "mse", "r2", "loss")


def baseline_skill(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Evaluate naive lag forecasts on the validation targets, as baselines for trained models."""
    return metrics.baseline_skill(filter_by_period(air_days(spark, data_dir), period))


def write_holdout_scores(
    holdout: DataFrame, forecaster: Forecaster, output_dir: str
) -> DataFrame:
    """Score a holdout panel one step ahead, write the predictions and pooled metrics, and return the metrics."""
    scored_df = write_table(
        _score_panel(holdout, forecaster), f"{output_dir}/holdout_predictions"
    ).read()
    scale_factor = forecaster.aqi_scale.spread
    metrics_df = metrics.regression_metrics(
        scored_df, expr("count_if(seq_idx = 0) AS city_count"), unit=scale_factor
    )
    metrics_df = metrics_df.withColumn("rmse_aqi", sqrt("mse") * lit(scale_factor))
    summary_df = metrics_df.selectExpr(
        "samples AS sequences", "city_count", "mse", "r2", "loss", "rmse_aqi"
    )
    return write_table(summary_df, f"{output_dir}/holdout_metrics").read()


def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HOLDOUT,
    model: str = CURRENT,
) -> DataFrame:
    """Evaluate a frozen model's one-step-ahead predictions on an out-of-time holdout period."""
    forecaster = load_model(spark, data_dir, model)
    return write_holdout_scores(
        load_isolated_panel(spark, data_dir, period),
        forecaster,
        resolve_output_dir(spark, output_dir),
    )


def holdout_comparison(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOLDOUT,
    model: str = CURRENT,
    points: int = 300,
) -> DataFrame:
    """Return actual and predicted AQI for the first ``points`` holdout rows in city and time order, for plotting."""
    scored_df = _score_panel(
        load_isolated_panel(spark, data_dir, period), load_model(spark, data_dir, model)
    )
    return metrics.actual_vs_predicted(
        scored_df, read_table(spark, data_dir, "cities"), points
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOLDOUT,
    current: str = CURRENT,
    candidate: str = CANDIDATE,
) -> DataFrame:
    """Compare two saved models per city on the holdout, to decide whether to promote the candidate."""
    holdout_df = load_isolated_panel(spark, data_dir, period)
    current_model, candidate_model = run_concurrently(
        spark,
        *[partial(load_model, spark, data_dir, name) for name in (current, candidate)],
    )
    return metrics.head_to_head(
        scoring.score_models(
            holdout_df, {"current": current_model, "candidate": candidate_model}
        )
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, period: Period = HOLDOUT, model: str = CURRENT
) -> DataFrame:
    """Measure a saved model's feature importance by masking one feature at a time on the holdout."""
    forecaster = load_model(spark, data_dir, model)
    inputs_df = scoring.build_model_inputs(
        load_isolated_panel(spark, data_dir, period), forecaster
    )
    return scoring.compute_feature_ablation(inputs_df, forecaster)


def _build_report_row(
    model_name: str, forecaster: Forecaster, history: DataFrame, holdout: DataFrame
) -> tuple:
    scored_df = _score_panel(history, forecaster).withColumn("split", sequence_split())
    scored_df = scored_df.unionByName(
        _score_panel(holdout, forecaster).withColumn("split", lit("holdout"))
    )
    metrics_df = metrics.grouped_metrics(
        scored_df, ["split"], unit=forecaster.aqi_scale.spread
    )
    by_split = {row["split"]: row.asDict() for row in metrics_df.collect()}
    train, val, test = split_metrics = [
        by_split.get(split, {}) for split in ("train", "val", "holdout")
    ]
    scores = (
        train.get("loss"),
        val.get("loss"),
        val.get("mse"),
        val.get("r2"),
        test.get("mse"),
        test.get("r2"),
    )
    return model_name, *[stats.get("samples", 0) for stats in split_metrics], *scores


def model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: Period = HISTORY,
    holdout: Period = HOLDOUT,
) -> DataFrame:
    """Write training loss, validation metrics and holdout metrics for every saved model. Missing metrics are null."""
    with (
        cached(load_history_panel(spark, data_dir, history)) as history_df,
        cached(load_isolated_panel(spark, data_dir, holdout)) as holdout_df,
    ):

        def evaluate_model(model_name: str) -> tuple:
            return _build_report_row(
                model_name,
                load_model(spark, data_dir, model_name),
                history_df,
                holdout_df,
            )

        rows = run_concurrently(
            spark,
            *[
                partial(evaluate_model, name)
                for name in list_model_names(spark, data_dir)
            ],
        )
    return write_table(
        create_local_df(spark, rows, _REPORT_SCHEMA),
        f"{resolve_output_dir(spark, output_dir)}/model_report",
    ).read()
