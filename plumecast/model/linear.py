"""Linear baselines for the network. Both are fitted exactly from partial sums that Spark aggregates across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from plumecast.columns import DAY_KEY, FEATURES, LAGS
from plumecast.errors import ModelError
from plumecast.model.learner import huber_total
from plumecast.model.scoring import vectors_to_matrix, matrix_to_vectors
from plumecast.operators.features import assemble_features, add_lag_features
from plumecast.operators.sequences import index_sequences, split_sequences
from plumecast.operators.series import repartition_by_city
from plumecast.session import cached

# Predictors of the per-city models: the intercept term and the most recent AQI values in the window.
AUTOREGRESSION_INPUTS = ("1D", "aqi", *[f"aqi_lag_{lag}" for lag in LAGS[:-1]])

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


class _LossEvaluation(NamedTuple):
    """The regularised loss at given coefficients, with its gradient, Hessian and an upper bound on the Hessian."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    bound: np.ndarray


def aggregate_batch_mean(
    examples: DataFrame, sum_batch: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Sum ``sum_batch(x, y)`` over all batches and divide by the row count. Return None if there are no rows."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums = np.r_[
                len(batch),
                sum_batch(vectors_to_matrix(batch["x"]), batch["y"].to_numpy()),
            ]
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    totals = (
        examples.mapInArrow(compute_partial_sums, "place bigint, part double")
        .groupBy("place")
        .sum("part")
        .collect()
    )
    sums = np.array([total for _, total in sorted(totals)])
    return sums[1:] / sums[0] if totals else None


def _evaluate_loss(
    examples: DataFrame, coefficients: np.ndarray, penalty: float
) -> _LossEvaluation | None:
    def sum_loss_terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        residuals = x @ coefficients - y
        inliers = x[np.abs(residuals) < 1]
        is_outlier = np.abs(residuals) >= 1
        hessian = inliers.T @ inliers
        hessian_bound = (
            hessian + (x[is_outlier].T / np.abs(residuals[is_outlier])) @ x[is_outlier]
        )
        return np.r_[
            huber_total(residuals),
            residuals.clip(-1, 1) @ x,
            hessian.ravel(),
            hessian_bound.ravel(),
        ]

    if (means := aggregate_batch_mean(examples, sum_loss_terms)) is None:
        return None
    size = len(coefficients)
    (loss,), gradient, matrices = np.split(means, [1, 1 + size])
    ridge = np.diag([0] + [2 * penalty] * (size - 1))
    ridge_gradient = ridge @ coefficients
    return _LossEvaluation(
        loss + coefficients @ ridge_gradient / 2,
        gradient + ridge_gradient,
        *(matrices.reshape(2, size, size) + ridge),
    )


def fit_robust_linear(train_df: DataFrame, penalty: float = 5e-5) -> np.ndarray | None:
    """Fit an intercept and weights that minimise the mean Huber loss on ``y`` plus ``penalty`` times the squared weights.

    The intercept is not penalised. The loss is piecewise quadratic, so Newton's method converges within a few passes.
    If a Newton step overshoots, an iteratively reweighted least squares (IRLS) step is taken instead, which always
    reduces the loss. Return None if there are no training rows.
    """
    with cached(
        train_df.select(assemble_features(["1", *FEATURES]).alias("x"), "y")
    ) as examples:
        coefficients = np.zeros(1 + len(FEATURES))
        if (current := _evaluate_loss(examples, coefficients, penalty)) is None:
            return None
        for _ in range(_MAX_ITERATIONS):
            irls_step = np.linalg.solve(current.bound, current.gradient)
            newton_step = (
                np.linalg.solve(current.curvature, current.gradient)
                if current.curvature[0, 0]
                else irls_step
            )
            if np.abs(newton_step).max() < _TOLERANCE:
                return coefficients - newton_step
            candidate = _evaluate_loss(examples, coefficients - newton_step, penalty)
            if candidate.loss <= current.loss * (1 + 1e-12):
                coefficients, current = coefficients - newton_step, candidate
            else:
                coefficients, current = coefficients - irls_step, _evaluate_loss(
                    examples, coefficients - irls_step, penalty
                )
    raise ModelError(
        f"the linear model did not converge within {_MAX_ITERATIONS} passes"
    )


def linear_prediction(coefficients: np.ndarray) -> Column:
    """Return a column with the scaled prediction from a row's features, given ``fit_robust_linear`` coefficients."""
    terms = zip(coefficients.tolist(), ["1", *FEATURES], strict=True)
    return expr(" + ".join(f"{weight!r}D * {name}" for weight, name in terms))


def build_autoregression_dataset(daily_df: DataFrame) -> DataFrame:
    """Build daily rows with unscaled AQI lags, the next value as target ``y``, and the same split as the forecaster."""
    aqi_df = repartition_by_city(daily_df.selectExpr(*DAY_KEY, "double(aqi) AS aqi"))
    return split_sequences(index_sequences(add_lag_features(aqi_df, lags=LAGS[:-1])))


def fit_autoregressions(
    df: DataFrame, penalty: float = 1.0, min_samples: int = 30
) -> DataFrame:
    """Fit a ridge regression (``intercept``, ``weights``) on the lags of each city with enough training samples.

    Spark aggregates the normal equations, and a vectorised UDF solves them for a batch of cities at a time.
    """
    terms = (*AUTOREGRESSION_INPUTS, "y")
    size = len(AUTOREGRESSION_INPUTS)
    products = ", ".join(
        f"sum({' * '.join(sorted([a, b]))})"
        for a in AUTOREGRESSION_INPUTS
        for b in terms
    )

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        equations = vectors_to_matrix(sums).reshape(-1, size, size + 1)
        ridge = np.diag([0] + [penalty] * (size - 1))
        return matrix_to_vectors(
            np.linalg.solve(equations[..., :-1] + ridge, equations[..., -1:])[..., 0]
        )

    train_by_city = df.filter("split = 'train'").groupBy("city")
    equations = train_by_city.agg(
        expr("count(*) AS train_samples"), expr(f"array({products}) AS sums")
    )
    solved = equations.filter(f"train_samples >= {min_samples}").withColumn(
        "solution", solve("sums")
    )
    weights_expr = f"slice(solution, 2, {size - 1}) AS weights"
    return solved.selectExpr(
        "city", "train_samples", "solution[0] AS intercept", weights_expr
    )


def apply_autoregressions(df: DataFrame, models: DataFrame) -> DataFrame:
    """Apply each city's model, returning its validation RMSE and its prediction from the latest rows."""
    terms = [
        f"weights[{i}] * {name}" for i, name in enumerate(AUTOREGRESSION_INPUTS[1:])
    ]
    recent = df.filter("split = 'val' OR seq_idx = sequences").join(models, "city")
    predictions = recent.withColumn("next", expr(f"intercept + {' + '.join(terms)}"))
    return predictions.groupBy("city", "train_samples").agg(
        expr("count(y) AS val_samples"),
        expr("sqrt(avg(pow(next - y, 2))) AS val_rmse"),
        expr("max_by(next, obs_date) AS predicted"),
    )
