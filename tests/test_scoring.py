"""Compare the jobs that score a saved model against a reference implementation."""

from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from plumecast.columns import FEATURES
from plumecast.functions.aqi import BAND_STYLES
from plumecast.periods import Period
from plumecast.plans import evaluation, forecast
from plumecast.sources.store import Store
from plumecast.streaming.daily import stream_forecasts
from tests.building import collect_sorted_tuples
from tests.by_hand import (
    ReferenceModel,
    assert_rows_match,
    band,
    build_history_by_city,
    build_holdout_by_city,
    run_forward_pass,
    build_panel_by_city,
)
from tests.comparing import run_sql

EMPTY_PERIOD = Period.parse("1999-01-01:1999-12-31")


@pytest.fixture(scope="module")
def model(odd_dir):
    return ReferenceModel(odd_dir)


@pytest.fixture(scope="module")
def series(odd_dir):
    return build_panel_by_city(odd_dir)


@pytest.fixture(scope="module")
def scores(model, series):
    return model.scores(series)


@pytest.fixture(scope="module")
def holdout(odd_dir, model):
    return model.scores(build_holdout_by_city(odd_dir))


@pytest.fixture(scope="module")
def listed(odd_dir):
    return {row["city"]: row for row in run_sql(odd_dir, "FROM cities").to_pylist()}


def predict_next_day(model, series):
    """Return ``(city, rows, forecast_date, prediction)`` for each city with a full input window."""
    return [
        (
            city,
            rows,
            rows[-1]["obs_date"] + timedelta(1),
            model.predict(model.features(rows)[-14:]),
        )
        for city, rows in series.items()
        if len(rows) >= 14
    ]


@pytest.mark.parametrize("rows_per_batch", [10_000, 5])
def test_scores_are_independent_of_arrow_batch_size(
    spark, odd_dir, scores, rows_per_batch
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        expected = scores[
            ["city", "target_date", "actual", "predicted"]
        ].values.tolist()
        assert_rows_match(evaluation.score_sequences(spark, odd_dir), expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_attention_profile(spark, odd_dir, scores):
    expected = [
        (season, step + 1, len(weights), weights.mean(), weights.min(), weights.max())
        for season, group in scores.groupby(
            scores.target_date.map(lambda target_date: target_date.month % 12 // 3 + 1)
        )
        for step, weights in enumerate(np.stack(group.attention).T)
    ]
    assert_rows_match(evaluation.attention_profile(spark, odd_dir), expected)


def test_band_confusion(spark, odd_dir, scores):
    expected = []
    for actual, predicted in product(range(1, 6), repeat=2):
        row = scores[scores.actual.map(band) == actual]
        cell = row[row.predicted.map(band) == predicted]
        mean_error = (cell.predicted - cell.actual).mean() if len(cell) else None
        expected.append(
            (
                actual,
                predicted,
                len(cell),
                len(cell) / len(row) if len(row) else None,
                mean_error,
            )
        )
    assert_rows_match(evaluation.band_confusion(spark, odd_dir), expected)


def test_validation_metrics_split_only_the_history_period(
    spark, odd_dir, model, scores
):
    targets = model.scores(build_history_by_city(odd_dir)).query("split == 'val'")[
        ["city", "target_date"]
    ]
    expected = [
        (city, len(group), *model.metrics(group))
        for city, group in scores.merge(targets).groupby("city")
    ]
    assert_rows_match(evaluation.validation_metrics(spark, odd_dir), expected)


def test_evaluate_holdout(spark, odd_dir, tmp_path, model, holdout):
    mse, r2, loss = model.metrics(holdout)
    expected = [
        (len(holdout), holdout.city.nunique(), mse, r2, loss, mse**0.5 * model.spread)
    ]
    assert_rows_match(
        evaluation.evaluate_holdout(spark, odd_dir, str(tmp_path)), expected
    )
    columns = ["city", "target_date", "actual", "predicted"]
    assert_rows_match(
        Store(spark, f"{tmp_path}/holdout_predictions").read()[columns],
        holdout[columns].values.tolist(),
    )


def test_empty_holdout_returns_null_metrics(spark, odd_dir):
    assert collect_sorted_tuples(
        evaluation.evaluate_holdout(spark, odd_dir, period=EMPTY_PERIOD)
    ) == [(0, 0, None, None, None, None)]
    ablation = collect_sorted_tuples(
        evaluation.feature_ablation(spark, odd_dir, period=EMPTY_PERIOD)
    )
    assert ablation == [(feature, None, None, None) for feature in sorted(FEATURES)]
    report_df = evaluation.model_report(spark, odd_dir, holdout=EMPTY_PERIOD)
    assert (
        collect_sorted_tuples(
            report_df, "holdout_sequences", "holdout_mse", "holdout_r2"
        )
        == [(0, None, None)] * 2
    )


def test_holdout_comparison(spark, odd_dir, holdout, listed):
    points = [row for row in holdout.itertuples() if row.city in listed]
    points.sort(key=lambda row: (listed[row.city]["ordinal"], row.target_date))
    expected = [
        (i, row.city, row.target_date, row.actual, row.predicted)
        for i, row in enumerate(points[:300])
    ]
    assert_rows_match(evaluation.holdout_comparison(spark, odd_dir), expected)


def test_compare_models(spark, odd_dir, holdout):
    candidate_scores = ReferenceModel(odd_dir, "candidate").scores(
        build_holdout_by_city(odd_dir)
    )
    errors = holdout.assign(
        old=holdout.predicted - holdout.actual,
        new=candidate_scores.predicted - candidate_scores.actual,
    )
    expected = []
    for city, group in errors.groupby("city"):
        current_rmse = np.sqrt((group.old**2).mean())
        candidate_rmse = np.sqrt((group.new**2).mean())
        candidate_wins = (group.new.abs() < group.old.abs()).sum()
        expected.append(
            (
                city,
                len(group),
                current_rmse,
                candidate_rmse,
                candidate_wins,
                "candidate" if candidate_rmse < current_rmse else "current",
            )
        )
    assert_rows_match(evaluation.compare_models(spark, odd_dir), expected)


def test_feature_ablation(spark, odd_dir, model, holdout):
    expected = []
    for feature in FEATURES:
        feature_mask = np.array(FEATURES) != feature
        ablated = holdout.assign(
            predicted=[
                model.predict(window * feature_mask) for window in holdout.window
            ]
        )
        mean_abs_change = (
            ablated.predicted - holdout.predicted
        ).abs().mean() / model.spread
        expected.append(
            (
                feature,
                model.metrics(holdout)[0],
                model.metrics(ablated)[0],
                mean_abs_change,
            )
        )
    assert_rows_match(evaluation.feature_ablation(spark, odd_dir), expected)


def test_model_report_includes_models_with_weights_and_scaler(spark, odd_dir):
    expected = []
    for name in ("current", "candidate"):
        model = ReferenceModel(odd_dir, name)
        history_scores = model.scores(build_history_by_city(odd_dir))
        holdout_scores = model.scores(build_holdout_by_city(odd_dir))
        train = history_scores[history_scores.split == "train"]
        val = history_scores[history_scores.split == "val"]
        losses = model.metrics(train)[2], model.metrics(val)[2]
        metrics = *losses, *model.metrics(val)[:2], *model.metrics(holdout_scores)[:2]
        expected.append((name, len(train), len(val), len(holdout_scores), *metrics))
    assert_rows_match(evaluation.model_report(spark, odd_dir), expected)


def test_forecast_next_day(spark, odd_dir, model, series):
    expected = [
        (city, forecast_date, predicted, int(predicted), [row["aqi"] for row in rows])
        for city, rows, forecast_date, predicted in predict_next_day(model, series)
    ]
    assert_rows_match(forecast.forecast_next_day(spark, odd_dir), expected)


def test_forecast_map(spark, odd_dir, model, series, listed):
    expected = [
        (
            city,
            listed[city]["ordinal"],
            listed[city]["province"],
            forecast_date,
            int(aqi),
            band(aqi),
            *BAND_STYLES[band(aqi)],
        )
        for city, _, forecast_date, aqi in predict_next_day(model, series)
        if city in listed
    ]
    assert_rows_match(forecast.publish_forecast_map(spark, odd_dir), expected)


def test_history_with_forecast(spark, odd_dir, model, series):
    expected = []
    for city, rows, forecast_date, predicted in predict_next_day(model, series):
        expected += [
            (city, i, row["obs_date"], "history", row["aqi"])
            for i, row in enumerate(rows)
        ]
        expected.append((city, len(rows), forecast_date, "forecast", int(predicted)))
    assert_rows_match(forecast.history_with_forecast(spark, odd_dir), expected)


def test_week_ahead_forecast_is_autoregressive(spark, odd_dir, model, series):
    expected = []
    for horizon in range(1, 8):
        predictions = predict_next_day(model, series)
        expected += [
            (city, horizon, forecast_date, predicted, int(predicted))
            for city, _, forecast_date, predicted in predictions
        ]
        series = {
            city: [*rows, rows[-1] | {"obs_date": forecast_date, "aqi": aqi}]
            for city, rows, forecast_date, aqi in predictions
        }
    assert_rows_match(forecast.forecast_week_ahead(spark, odd_dir), expected)


def test_forecast_intervals_use_residuals_from_same_band(
    spark, odd_dir, model, series, scores
):
    intervals_df = forecast.forecast_intervals(spark, odd_dir)
    expected = [
        (city, predicted, band(predicted))
        for city, _, _, predicted in predict_next_day(model, series)
    ]
    assert_rows_match(intervals_df.select("city", "predicted", "band"), expected)
    for row in intervals_df.collect():
        residuals = np.sort(
            (scores.actual - scores.predicted)[scores.predicted.map(band) == row.band]
        )
        assert row.samples == len(residuals)
        for bound, quantile in ((row.lower_aqi, 0.05), (row.upper_aqi, 0.95)):
            within_tolerance = residuals[
                np.abs(np.arange(1, len(residuals) + 1) - quantile * len(residuals))
                <= 0.005 * len(residuals) + 1
            ]
            assert (
                within_tolerance.min() - 1e-9
                <= bound - row.predicted
                <= within_tolerance.max() + 1e-9
            )


def test_attention_context_vector_reproduces_forecast(spark, odd_dir, model, series):
    actual_by_city = {
        row.city: row for row in forecast.forecast_attention(spark, odd_dir).collect()
    }
    tensors = model.tensors
    for city, rows, forecast_date, _ in predict_next_day(model, series):
        (output, attention), row = run_forward_pass(
            tensors, model.features(rows)[-14:]
        ), actual_by_city.pop(city)
        head = np.maximum(0, tensors["head1"] @ row.context + tensors["head1_bias"])
        assert (row.forecast_date, row.weights) == (
            forecast_date,
            pytest.approx(attention),
        )
        assert tensors["head2"] @ head + tensors["head2_bias"] == pytest.approx(output)
    assert not actual_by_city


def test_stream_forecasts_uses_upserted_daily_rows(spark, odd_dir, model):
    expected = [
        (city, len(rows), forecast_date, predicted, int(predicted))
        for city, rows, forecast_date, predicted in predict_next_day(
            model, build_panel_by_city(odd_dir, "upsert_daily_files")
        )
    ]
    assert_rows_match(stream_forecasts(spark, odd_dir), expected)
