"""Logistic regression on the latest row of each window, predicting the probability that a city's next day is polluted."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from plumecast.columns import FEATURES
from plumecast.errors import ModelError
from plumecast.functions.aqi import POLLUTED_AQI_THRESHOLD
from plumecast.model.linear import aggregate_batch_mean
from plumecast.operators.features import assemble_features
from plumecast.operators.scaling import Scaler, scaler_from_statistics
from plumecast.session import cached, create_local_df
from plumecast.sources.exports import write_table
from plumecast.sources.store import Store

POLLUTED_TODAY = f"observed_aqi >= {POLLUTED_AQI_THRESHOLD}"
POLLUTED_NEXT = f"actual >= {POLLUTED_AQI_THRESHOLD}"
# Extra inputs: today's polluted flag, plus AQI and precipitation compressed because their extremes add little signal.
RISK_INPUTS = (
    "1",
    *FEATURES,
    f"int({POLLUTED_TODAY})",
    "asinh(observed_aqi)",
    "tanh(precipitation)",
)

_MAX_PASSES, _TOLERANCE = 200, 1e-13
_SAVED_MODEL_SCHEMA = (
    "inputs array<string>, weights array<double>, penalty double, "
    "scaler array<struct<feature string, center double, spread double>>"
)


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression with one weight per input. ``inputs`` are SQL expressions over features scaled by ``scaler``."""

    inputs: tuple[str, ...]
    weights: tuple[float, ...]
    penalty: float
    scaler: Scaler

    @classmethod
    def fit(
        cls, train_df: DataFrame, scaler: Scaler, penalty: float = 1e-4
    ) -> RiskModel | None:
        """Minimise the mean log loss over ``train_df`` plus ``penalty`` times half the squared L2 norm of the weights.

        Each Newton iteration runs one aggregation job, and a step that increases the loss is halved.
        Return None if there are no training sequences.
        """
        examples_df = train_df.select(
            assemble_features(RISK_INPUTS).alias("x"),
            expr(f"double({POLLUTED_NEXT}) AS y"),
        )
        weights = np.zeros(len(RISK_INPUTS))
        step = np.zeros(len(RISK_INPUTS))
        best_loss = np.inf
        with cached(examples_df) as cached_df:
            for _ in range(_MAX_PASSES):
                if (
                    evaluation := _evaluate_loss(cached_df, weights - step, penalty)
                ) is None:
                    return None
                loss, gradient, hessian = evaluation
                if loss > best_loss + _TOLERANCE:
                    step /= 2
                    continue
                weights, step, best_loss = (
                    weights - step,
                    np.linalg.solve(hessian, gradient),
                    loss,
                )
                if gradient @ step < _TOLERANCE:
                    return cls(
                        RISK_INPUTS, tuple((weights - step).tolist()), penalty, scaler
                    )
        raise ModelError(f"the classifier did not converge within {_MAX_PASSES} passes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a saved model from ``path``."""
        (row,) = Store(spark, path).read().collect()
        return cls(
            tuple(row.inputs),
            tuple(row.weights),
            row.penalty,
            scaler_from_statistics(row.scaler),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the inputs, weights, penalty and scaler as a single-row table."""
        scaler = [(feature, *scale) for feature, scale in self.scaler.items()]
        write_table(
            create_local_df(
                spark,
                [(self.inputs, self.weights, self.penalty, scaler)],
                _SAVED_MODEL_SCHEMA,
            ),
            path,
        )

    def probability(self) -> Column:
        """Return the predicted probability that the day after a feature row is polluted."""
        logit_sql = " + ".join(
            f"{weight!r}D * {term}"
            for weight, term in zip(self.weights, self.inputs, strict=True)
        )
        return expr(f"1 / (1 + exp(-({logit_sql})))")


def _evaluate_loss(
    examples_df: DataFrame, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, np.ndarray] | None:
    """Return the regularised loss, gradient and Hessian at ``weights``, or None if there are no examples."""

    def compute_batch_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        logits = x @ weights
        probabilities = np.exp(-np.logaddexp(0, -logits))
        hessian = (x.T * (probabilities * (1 - probabilities))) @ x
        return np.r_[
            np.sum(np.logaddexp(0, logits) - y * logits),
            (probabilities - y) @ x,
            hessian.ravel(),
        ]

    if (means := aggregate_batch_mean(examples_df, compute_batch_sums)) is None:
        return None
    num_weights = len(weights)
    (loss,), gradient, hessian = np.split(means, [1, 1 + num_weights])
    ridge = penalty * np.eye(num_weights)
    return (
        loss + penalty * weights @ weights / 2,
        gradient + penalty * weights,
        hessian.reshape(num_weights, num_weights) + ridge,
    )


def base_rate(train_df: DataFrame) -> Column:
    """Return the training rate of polluted targets, conditional on whether today is polluted; 0 for an unseen state."""
    rate_by_state = dict(
        train_df.groupBy(expr(POLLUTED_TODAY))
        .agg(expr(f"avg(int({POLLUTED_NEXT}))"))
        .collect()
    )
    return when(expr(POLLUTED_TODAY), rate_by_state.get(True, 0.0)).otherwise(
        rate_by_state.get(False, 0.0)
    )
