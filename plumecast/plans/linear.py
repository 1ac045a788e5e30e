"""Linear models: lightweight baselines for the recurrent forecaster, and a polluted-day risk classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sqrt

from plumecast.columns import FEATURES, WINDOW_ROWS
from plumecast.model import linear
from plumecast.model.risk import POLLUTED_NEXT, RiskModel, base_rate
from plumecast.operators.features import build_features
from plumecast.operators.metrics import grouped_metrics
from plumecast.operators.scaling import invert_scaler
from plumecast.operators.sequences import index_sequences, split_sequences
from plumecast.operators.series import filter_by_period
from plumecast.periods import HISTORY, HOLDOUT, Period
from plumecast.plans.inputs import air_days, load_history_panel, load_isolated_panel
from plumecast.plans.training import training_data
from plumecast.session import (
    cached,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
)
from plumecast.sources.exports import write_table

_RISK_SCHEMA = "city string, target_date date, polluted boolean, base_rate double, probability double"


def robust_linear_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HISTORY,
) -> DataFrame:
    """Fit one linear model on each window's latest row with the network's loss; return validation metrics per city.

    The saved model has one row for the intercept and one per feature, with its weight and scaling parameters.
    """
    output_root = resolve_output_dir(spark, output_dir)
    with training_data(load_history_panel(spark, data_dir, period), WINDOW_ROWS) as (
        indexed_rows,
        scaler,
    ):
        dataset = split_sequences(indexed_rows)
        coefficients = linear.fit_robust_linear(dataset.filter("split = 'train'"))
        if coefficients is None:
            return create_local_df(
                spark, [], "city string, samples bigint, rmse double, mae double"
            )
        terms = [
            (name, weight, *scaler.get(name, (None, None)))
            for name, weight in zip(["intercept", *FEATURES], coefficients, strict=True)
        ]
        model = create_local_df(
            spark, terms, "feature string, weight double, center double, spread double"
        )
        predicted = invert_scaler(linear.linear_prediction(coefficients), scaler["aqi"])
        metrics = grouped_metrics(
            dataset.filter("split = 'val'").withColumn("predicted", predicted), ["city"]
        )
        metrics = metrics.select("city", "samples", sqrt("mse").alias("rmse"), "mae")
        metrics_store, _ = run_concurrently(
            spark,
            lambda: write_table(metrics, f"{output_root}/linear_validation"),
            lambda: write_table(model, f"{output_root}/linear_model"),
        )
    return metrics_store.read()


def city_autoregressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HISTORY,
) -> DataFrame:
    """Fit and save an AR(7) model per city; return each model's validation error and next-day prediction."""
    output_root = resolve_output_dir(spark, output_dir)
    with cached(
        linear.build_autoregression_dataset(
            filter_by_period(air_days(spark, data_dir), period)
        )
    ) as dataset:
        models = write_table(
            linear.fit_autoregressions(dataset), f"{output_root}/autoregressions"
        ).read()
        return write_table(
            linear.apply_autoregressions(dataset, models),
            f"{output_root}/autoregression_forecasts",
        ).read()


def polluted_day_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: Period = HISTORY,
    holdout: Period = HOLDOUT,
) -> DataFrame:
    """Train a next-day pollution classifier and return its predicted probability for every holdout target.

    ``base_rate`` is a baseline conditioned only on the current day's state. The classifier is saved, along with Brier
    scores for both the classifier and the baseline.
    """
    output_root = resolve_output_dir(spark, output_dir)
    with training_data(load_history_panel(spark, data_dir, history), WINDOW_ROWS) as (
        indexed_rows,
        scaler,
    ):
        training_rows = split_sequences(indexed_rows).filter("split = 'train'")
        fitted_model = RiskModel.fit(training_rows, scaler)
        baseline = base_rate(training_rows)
    if fitted_model is None:
        return create_local_df(spark, [], _RISK_SCHEMA)
    fitted_model.save(spark, f"{output_root}/risk_model")
    model = RiskModel.load(spark, f"{output_root}/risk_model")
    holdout_rows = index_sequences(
        build_features(load_isolated_panel(spark, data_dir, holdout), model.scaler)
    )
    output_columns = {
        "polluted": expr(POLLUTED_NEXT),
        "base_rate": baseline,
        "probability": model.probability(),
    }
    predictions = holdout_rows.filter(
        "seq_idx >= 0 AND seq_idx < sequences"
    ).withColumns(output_columns)
    risks = write_table(
        predictions.select("city", "target_date", *output_columns),
        f"{output_root}/risks",
    ).read()
    brier_score_exprs = [
        f"avg(pow({name} - int(polluted), 2)) AS {name}_mse"
        for name in ("probability", "base_rate")
    ]
    write_table(
        risks.selectExpr("count(*) AS samples", *brier_score_exprs),
        f"{output_root}/risk_scores",
    )
    return risks
