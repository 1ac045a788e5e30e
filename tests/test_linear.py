"""The linear models minimise their losses exactly, and the classifier outperforms its base rate."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumecast.columns import FEATURES
from plumecast.model.risk import RiskModel
from plumecast.periods import Period
from plumecast.plans.linear import (
    city_autoregressions,
    polluted_day_risk,
    robust_linear_forecaster,
)
from plumecast.sources.store import Store
from tests.building import copy_tables
from tests.by_hand import (
    assert_rows_match,
    build_history_by_city,
    build_holdout_by_city,
)
from tests.comparing import run_sql_definition, run_sql


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_robust_model_converges_to_zero_gradient(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    result_df = robust_linear_forecaster(spark, data_dir, str(tmp_path))
    saved_params = {
        row.feature: row
        for row in Store(spark, f"{tmp_path}/linear_model").read().collect()
    }
    weights = np.array([saved_params[name].weight for name in ("intercept", *FEATURES)])

    sequences = run_sql_definition(data_dir, "sliding_sequences").to_pandas()
    inputs = np.array([[1, *window[-1]] for window in sequences.x])
    train_mask = sequences.split == "train"
    errors = inputs @ weights - sequences.y
    gradient = (
        errors[train_mask].clip(-1, 1) @ inputs[train_mask] / train_mask.sum()
        + 0.0001 * np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-11

    errors_by_city = (errors[~train_mask] * saved_params["aqi"].spread).groupby(
        sequences.city
    )
    assert_rows_match(
        result_df,
        [
            (
                city,
                len(city_errors),
                np.sqrt((city_errors**2).mean()),
                city_errors.abs().mean(),
            )
            for city, city_errors in errors_by_city
        ],
    )


def test_robust_forecaster_returns_empty_without_training_rows(spark, odd_dir):
    assert robust_linear_forecaster(
        spark, odd_dir, period=Period.parse("2025-10-01:2025-10-15")
    ).isEmpty()


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_autoregressions_match_per_city_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for city, rows in build_history_by_city(data_dir).items():
        values, train_size = (
            np.array([row["aqi"] for row in rows]),
            (len(rows) - 14) * 4 // 5,
        )
        if train_size >= 30:
            inputs = np.array(
                [[1, *values[i - 7 : i]] for i in range(14, len(values) + 1)]
            )
            ridge_system = (
                np.vstack([inputs[:train_size], np.eye(8)[1:]]),
                np.r_[values[14 : 14 + train_size], np.zeros(7)],
            )
            predicted = inputs @ np.linalg.lstsq(*ridge_system)[0]
            errors = predicted[train_size:-1] - values[14 + train_size :]
            expected.append(
                (
                    city,
                    train_size,
                    len(errors),
                    np.sqrt((errors**2).mean()),
                    predicted[-1],
                )
            )
    assert_rows_match(city_autoregressions(spark, data_dir), expected, tolerance=1e-8)


def test_polluted_day_risk_outperforms_base_rate(spark, sample_dir, tmp_path):
    risks_pdf = polluted_day_risk(spark, sample_dir, str(tmp_path)).toPandas()
    brier_scores = [
        ((risks_pdf[column] - risks_pdf.polluted) ** 2).mean()
        for column in ("probability", "base_rate")
    ]
    assert (
        risks_pdf.polluted.sum() >= 100
        and risks_pdf.probability.between(0, 1).all()
        and brier_scores[0] < 0.9 * brier_scores[1]
    )
    assert Store(spark, f"{tmp_path}/risk_scores").read().first() == pytest.approx(
        (len(risks_pdf), *brier_scores)
    )


def test_risk_model_uses_training_base_rates_without_holdout_leakage(
    spark, odd_dir, tmp_path
):
    risks_df = polluted_day_risk(spark, odd_dir, f"{tmp_path}/a")
    outcomes = {False: [], True: []}
    for rows in build_history_by_city(odd_dir).values():
        for i in range(14, 14 + (len(rows) - 14) * 4 // 5):
            outcomes[rows[i - 1]["aqi"] >= 100].append(rows[i]["aqi"] >= 100)
    expected = [
        (
            city,
            rows[i]["obs_date"],
            rows[i]["aqi"] >= 100,
            np.mean(outcomes[rows[i - 1]["aqi"] >= 100] or [0]),
        )
        for city, rows in build_holdout_by_city(odd_dir).items()
        for i in range(14, len(rows))
    ]
    assert_rows_match(risks_df.drop("probability"), expected)

    pq.write_table(
        run_sql(odd_dir, "FROM daily_air WHERE obs_date < '2026-01-01'"),
        tmp_path / "daily_air.parquet",
    )
    assert polluted_day_risk(
        spark, copy_tables(odd_dir, tmp_path, "daily_weather"), f"{tmp_path}/b"
    ).isEmpty()
    model_with_holdout, model_without_holdout = (
        RiskModel.load(spark, f"{tmp_path}/{run}/risk_model") for run in "ab"
    )
    assert model_with_holdout.weights == pytest.approx(model_without_holdout.weights)


def test_polluted_day_risk_returns_empty_without_training_sequences(spark, odd_dir):
    assert polluted_day_risk(
        spark, odd_dir, history=Period.parse("2025-12-25:2025-12-31")
    ).isEmpty()
