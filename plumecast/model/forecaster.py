"""The recurrent forecaster (weights, scaler and settings), with utilities to save and load it."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from plumecast.columns import FEATURES, MEASUREMENT_COLUMNS, WINDOW_ROWS
from plumecast.errors import MissingInputError, ModelError
from plumecast.model.network import Architecture, Tensors
from plumecast.operators.scaling import Scale, Scaler, scaler_from_statistics
from plumecast.session import run_concurrently, create_local_df
from plumecast.sources.layouts import column_layout
from plumecast.sources.store import Store
from plumecast.sources.tables import has_table, read_table

CURRENT, CANDIDATE = "current", "candidate"
# Model name for weights produced without training data, so that no job mistakes them for a trained model.
UNTRAINED = "untrained"

_MODEL_TABLES = ("model_weights", "model_scalers")
_SAVED_MODEL_SCHEMA = (
    "tensors array<struct<tensor string, dims array<int>, weights array<double>>>, "
    "scaler array<struct<feature string, center double, spread double>>, "
    "steps int, features array<string>, layers int, settings string, name string, version int"
)


@dataclass(frozen=True, eq=False)
class Forecaster:
    """Model weights with their fitted scaler, input window definition and training settings.

    The weights and scaler are validated for completeness and consistency on construction.
    """

    tensors: Tensors
    scaler: Scaler
    steps: int = WINDOW_ROWS
    features: tuple[str, ...] = FEATURES
    layers: int = 2
    settings: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        shapes = Architecture(
            len(self.features), self.hidden_size, self.layers
        ).shapes()
        if mismatched_names := shapes.keys() ^ self.tensors.keys():
            raise ModelError(
                f"missing or unexpected tensors: {', '.join(sorted(mismatched_names))}"
            )
        for name, tensor in self.tensors.items():
            if tensor.shape != shapes[name]:
                raise ModelError(
                    f"tensor {name} has the shape {tensor.shape} instead of {shapes[name]}"
                )
            if not np.isfinite(tensor).all():
                raise ModelError(
                    f"tensor {name} has weights that are missing or not finite"
                )
        _validate_scaler(self.scaler)

    @property
    def hidden_size(self) -> int:
        """The number of units in each recurrent layer."""
        return np.size(self.tensors.get("attention", ()))

    @property
    def aqi_scale(self) -> Scale:
        """The scale of the network's output."""
        return self.scaler["aqi"]


def _validate_scaler(scaler: Scaler) -> Scaler:
    if missing := [name for name in MEASUREMENT_COLUMNS if name not in scaler]:
        raise ModelError(f"the scaler lacks {', '.join(missing)}")
    for name, (center, spread) in scaler.items():
        if center is not None and not (
            spread and math.isfinite(center) and math.isfinite(spread)
        ):
            raise ModelError(
                f"{name} cannot be scaled with center {center} and spread {spread}"
            )
    return scaler


def _rows_to_tensors(rows: Iterable[Row]) -> Tensors:
    tensors = {}
    for row in rows:
        if (
            None in row.dims
            or min(row.dims, default=0) < 0
            or len(row.weights) != math.prod(row.dims)
        ):
            raise ModelError(
                f"tensor {row.tensor} has {len(row.weights)} weights for the shape {tuple(row.dims)}"
            )
        tensors[row.tensor] = np.array(row.weights, np.float64).reshape(row.dims)
    return tensors


class ModelStore:
    """A versioned store of named models in ``<base_dir>/models``. Saving adds a version and keeps earlier ones."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._store = Store(
            spark, f"{base_dir}/models", column_layout("name", "version")
        )

    def versions(self) -> dict[str, int]:
        """Return the latest version of each model. Versions start at 1."""
        return (
            dict(self._store.read().groupBy("name").max("version").collect())
            if self._store.exists
            else {}
        )

    def save(self, name: str, model: Forecaster) -> int:
        """Save the weights, scaler and settings together as a new version, and return the version number."""
        version = self.versions().get(name, 0) + 1
        tensors = [
            (tensor, list(weights.shape), weights.ravel())
            for tensor, weights in model.tensors.items()
        ]
        scaler = [(feature, *scale) for feature, scale in model.scaler.items()]
        row = (
            tensors,
            scaler,
            model.steps,
            list(model.features),
            model.layers,
            json.dumps(model.settings),
        )
        self._store.replace_parts(
            create_local_df(
                self._store.spark, [(*row, name, version)], _SAVED_MODEL_SCHEMA
            )
        )
        return version

    def load(self, name: str, version: int | None = None) -> Forecaster:
        """Load a saved model, defaulting to its latest version."""
        version = version or self.versions().get(name, 1)
        predicate = (col("name") == name) & (col("version") == version)
        if not (row := self._store.exists and self._store.read(predicate).first()):
            raise MissingInputError(f"{self._store.path} has no model {name}@{version}")
        tensors = _rows_to_tensors(row.tensors)
        scaler = scaler_from_statistics(row.scaler)
        return Forecaster(
            tensors,
            scaler,
            row.steps,
            tuple(row.features),
            row.layers,
            json.loads(row.settings),
        )


def _read_model_rows(
    spark: SparkSession, data_dir: str, table: str, name: str
) -> list[Row]:
    if (
        rows := read_table(spark, data_dir, table)
        .filter(col("model_name") == name)
        .collect()
    ):
        return rows
    raise MissingInputError(f"{table} in {data_dir} has no model {name!r}")


def load_model(spark: SparkSession, data_dir: str, name: str = CURRENT) -> Forecaster:
    """Load a model's latest version from the store in ``data_dir``, falling back to the weights and scaler tables."""
    store = ModelStore(spark, data_dir)
    if name in store.versions():
        return store.load(name)
    weights, scaler = run_concurrently(
        spark,
        *[
            partial(_read_model_rows, spark, data_dir, table, name)
            for table in _MODEL_TABLES
        ],
    )
    try:
        return Forecaster(_rows_to_tensors(weights), scaler_from_statistics(scaler))
    except ModelError as error:
        raise ModelError(f"model {name!r}: {error}") from None


def load_scaler(spark: SparkSession, data_dir: str, name: str = CURRENT) -> Scaler:
    """Load the scaler of the model that ``load_model`` would return, for jobs that do not need the weights."""
    store = ModelStore(spark, data_dir)
    if name in store.versions():
        return store.load(name).scaler
    return _validate_scaler(
        scaler_from_statistics(_read_model_rows(spark, data_dir, "model_scalers", name))
    )


def list_model_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the models in ``data_dir`` that have both weights and a scaler."""
    names = set(ModelStore(spark, data_dir).versions())
    if all(has_table(spark, data_dir, table) for table in _MODEL_TABLES):
        with_weights, with_scaler = (
            read_table(spark, data_dir, table).select("model_name")
            for table in _MODEL_TABLES
        )
        names.update(name for (name,) in with_weights.intersect(with_scaler).collect())
    return sorted(names)
