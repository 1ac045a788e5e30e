"""Reference implementation of the forecaster's features, network and metrics, computed per window without Spark."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plumecast.columns import MEASUREMENT_COLUMNS
from plumecast.definitions import load_sql_definition
from tests.comparing import assert_same_rows, run_sql


def build_panel_by_city(
    data_dir: str, air_definition: str = "air_days", dates: str = "true"
) -> dict[str, list[dict]]:
    """Build each city's panel rows in date order from ``air_definition``, filtered by the SQL predicate ``dates``."""
    sql = f"WITH given_air AS (FROM ({load_sql_definition(air_definition)}) WHERE {dates}) FROM ({load_sql_definition('filled_panel')})"
    rows_by_city = defaultdict(list)
    for row in run_sql(data_dir, f"{sql} ORDER BY city, obs_date").to_pylist():
        rows_by_city[row["city"]].append(row)
    return rows_by_city


def build_holdout_by_city(data_dir: str) -> dict[str, list[dict]]:
    return build_panel_by_city(
        data_dir, dates="obs_date BETWEEN '2026-01-01' AND '2026-06-01'"
    )


def build_history_by_city(data_dir: str) -> dict[str, list[dict]]:
    return {
        city: [
            row
            for row in rows
            if date(2023, 1, 1) <= row["obs_date"] <= date(2025, 12, 31)
        ]
        for city, rows in build_panel_by_city(data_dir).items()
    }


def run_forward_pass(
    tensors: dict[str, np.ndarray], window: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the model output and attention weights for one window of shape (step, feature)."""
    for layer in sorted({name[:2] for name in tensors if name.endswith("_input")}):
        hidden_state = cell_state = np.zeros(len(tensors["attention"]))
        bias = tensors[f"{layer}_input_bias"] + tensors[f"{layer}_hidden_bias"]
        hidden_states = []
        for row in window:
            preactivations = (
                tensors[f"{layer}_input"] @ row
                + tensors[f"{layer}_hidden"] @ hidden_state
                + bias
            ).reshape(4, -1)
            gates = 1 / (1 + np.exp(-preactivations))
            cell_state = gates[1] * cell_state + gates[0] * np.tanh(preactivations[2])
            hidden_state = gates[3] * np.tanh(cell_state)
            hidden_states.append(hidden_state)
        window = np.array(hidden_states)
    attention = np.exp(window @ tensors["attention"])
    attention /= attention.sum()
    head_activations = np.maximum(
        0, tensors["head1"] @ (attention @ window) + tensors["head1_bias"]
    )
    return (
        tensors["head2"] @ head_activations + tensors["head2_bias"]
    ).item(), attention


class ReferenceModel:
    """A NumPy forecaster loaded from the ``model_weights`` and ``model_scalers`` tables."""

    def __init__(self, data_dir: str, name: str = "current") -> None:
        def read_model_rows(table: str) -> list[dict]:
            return pq.read_table(
                f"{data_dir}/{table}.parquet", filters=[("model_name", "=", name)]
            ).to_pylist()

        self.tensors = {
            row["tensor"]: np.reshape(row["weights"], row["dims"])
            for row in read_model_rows("model_weights")
        }
        self.scaler = {
            row["feature"]: (row["center"], row["spread"])
            for row in read_model_rows("model_scalers")
        }
        self.center, self.spread = self.scaler["aqi"]

    def features(self, rows: list[dict]) -> np.ndarray:
        matrix, aqi_history = [], []
        for row in rows:
            scaled = [
                (
                    0
                    if row[col] is None
                    else (row[col] - self.scaler[col][0]) / self.scaler[col][1]
                )
                for col in MEASUREMENT_COLUMNS
            ]
            obs_date = row["obs_date"]
            calendar = [
                obs_date.month,
                obs_date.day,
                obs_date.weekday(),
                obs_date.month % 12 // 3 + 1,
            ]
            lags = [
                aqi_history[-lag] if len(aqi_history) >= lag else 0
                for lag in range(1, 8)
            ]
            rolling_means = [
                sum(aqi_history[-size:]) / size if len(aqi_history) >= size else 0
                for size in (3, 7)
            ]
            matrix.append(scaled + calendar + lags + rolling_means)
            aqi_history.append(scaled[6])
        return np.array(matrix)

    def predict(self, window: np.ndarray) -> float:
        return run_forward_pass(self.tensors, window)[0] * self.spread + self.center

    def scores(self, rows_by_city: dict[str, list[dict]]) -> pd.DataFrame:
        """Return one row per target with its input window, 80/20 train/validation split label and prediction."""
        records = []
        for city, rows in rows_by_city.items():
            features = self.features(rows)
            for i in range(14, len(rows)):
                output, attention = run_forward_pass(self.tensors, features[i - 14 : i])
                records.append(
                    {
                        "city": city,
                        "target_date": rows[i]["obs_date"],
                        "actual": rows[i]["aqi"],
                        "predicted": output * self.spread + self.center,
                        "split": (
                            "train" if i - 14 < (len(rows) - 14) * 4 // 5 else "val"
                        ),
                        "window": features[i - 14 : i],
                        "attention": attention,
                    }
                )
        return pd.DataFrame(records)

    def metrics(self, scores: pd.DataFrame) -> tuple[float, float | None, float]:
        """Return the MSE, R² and Huber loss, computed on scaled values."""
        errors = np.abs(scores.predicted - scores.actual) / self.spread
        mse = (errors**2).mean()
        r2 = (
            1 - mse / np.var(scores.actual / self.spread)
            if scores.actual.nunique() > 1
            else float(mse == 0)
        )
        return mse, r2 if len(scores) > 1 else None, huber_loss(errors)


def huber_loss(errors: np.ndarray) -> float:
    return np.where(np.abs(errors) < 1, errors**2 / 2, np.abs(errors) - 0.5).mean()


def band(aqi: float) -> int:
    return 1 + sum(int(aqi) >= threshold for threshold in (50, 75, 100, 151))


def assert_rows_match(
    result_df: DataFrame, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame matches a non-empty list of expected rows, ignoring row order."""
    actual = result_df.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert records
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema), tolerance)
