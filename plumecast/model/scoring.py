"""Batch inference over sliding windows of indexed feature rows.

Each row is sent to Python once, in sorted order, and the overlapping windows are built inside the task. A task holds
only one Arrow batch and a few preceding rows in memory, regardless of series length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, lit, posexplode, struct
from pyspark.sql.types import ArrayType, DoubleType

from plumecast.columns import DAY_KEY, MEASUREMENT_COLUMNS
from plumecast.functions.dates import season
from plumecast.model.forecaster import Forecaster
from plumecast.model.network import ForwardPass, extract_windows
from plumecast.operators.features import (
    assemble_features,
    build_features,
    build_recent_features,
)
from plumecast.operators.scaling import invert_scaler, standardize_array
from plumecast.operators.sequences import FoldPlan, index_sequences
from plumecast.operators.series import repartition_by_city

# Takes a chunk of windows and the passthrough columns of each window's last row; returns shape (output, window).
Kernel = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]

TARGET_COLUMNS = ("city", "seq_idx", "sequences", "target_date", "actual")

# Windows per kernel call, chosen so that the arrays for one time step fit in the CPU cache.
_CHUNK_SIZE = 256


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def build_model_inputs(panel: DataFrame, model: Forecaster) -> DataFrame:
    """Build the panel's features with the model's fitted scaler and index them for the model's window length."""
    return index_sequences(build_features(panel, model.scaler), model.steps)


def build_serving_inputs(
    panel: DataFrame, model: Forecaster, with_history: bool = False
) -> DataFrame:
    """Like ``build_model_inputs``, but only for each city's latest window, optionally with its AQI ``history``."""
    return index_sequences(
        build_recent_features(panel, model.scaler, model.steps, with_history),
        model.steps,
    )


def map_windows(
    indexed_df: DataFrame,
    features: Sequence[str],
    steps: int,
    kernel: Kernel,
    keep: Sequence[str],
    start: Column | None = None,
    stop: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to each city's windows with ``seq_idx`` from ``start`` (inclusive) to ``stop`` (exclusive).

    The default range covers all windows that have a target. Each window yields one row with the ``keep`` columns and
    an ``outputs`` array. If a city's series is replicated, the ``within`` columns identify each copy.
    """
    seq_idx = col("seq_idx")
    start = lit(0) if start is None else start
    stop = col("sequences") if stop is None else stop
    in_range_df = indexed_df.filter((seq_idx > start - steps) & (seq_idx < stop))
    # Upstream window functions already produce this partitioning and ordering, so Spark adds no shuffle or sort.
    sorted_df = repartition_by_city(in_range_df).sortWithinPartitions(
        "city", *within, "obs_date"
    )
    is_window_end = (seq_idx >= 0) & (seq_idx >= start)
    input_df = sorted_df.select(
        *keep,
        assemble_features(features).alias("vector"),
        is_window_end.alias("wanted"),
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookback = np.empty((0, len(features)))
        for batch in filter(len, batches):
            matrix = np.concatenate([lookback, vectors_to_matrix(batch["vector"])])
            end_indices = len(lookback) + np.flatnonzero(
                batch["wanted"].to_numpy(zero_copy_only=False)
            )
            passthrough, lookback = (
                batch.select(keep).filter(batch["wanted"]),
                matrix[-steps:],
            )
            outputs = [
                np.atleast_2d(
                    kernel(
                        extract_windows(
                            matrix, end_indices[i : i + _CHUNK_SIZE], steps
                        ),
                        passthrough.slice(i, _CHUNK_SIZE),
                    )
                ).T
                for i in range(0, len(end_indices), _CHUNK_SIZE)
            ]
            if outputs:
                yield passthrough.append_column(
                    "outputs", matrix_to_vectors(np.concatenate(outputs))
                )

    return input_df.mapInArrow(
        process_partition,
        input_df.schema[: len(keep)].add("outputs", ArrayType(DoubleType())),
    )


def _with_predictions(scored_df: DataFrame, model: Forecaster) -> DataFrame:
    """Replace the network's single output with a ``predicted`` column in AQI units."""
    return scored_df.withColumn(
        "predicted", invert_scaler(expr("outputs[0]"), model.aqi_scale)
    ).drop("outputs")


def score_sequences(
    indexed_df: DataFrame,
    model: Forecaster,
    start: Column | None = None,
    stop: Column | None = None,
    keep: Sequence[str] = TARGET_COLUMNS,
) -> DataFrame:
    """Return the ``predicted`` AQI, in original units, for a range of each city's windows (see ``map_windows``)."""
    tensors = model.tensors

    def predict(windows: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        return ForwardPass(tensors, windows).output

    return _with_predictions(
        map_windows(
            indexed_df, model.features, model.steps, predict, keep, start, stop
        ),
        model,
    )


def score_models(panel: DataFrame, models: Mapping[str, Forecaster]) -> DataFrame:
    """Score the targets common to all ``models`` in a single pass, with a prediction column named after each model."""
    df = panel.withColumn("raw", struct(*MEASUREMENT_COLUMNS))
    input_columns = []
    model_specs = []
    for name, model in models.items():
        model_columns = {
            f"{name}_{feature}": col(feature) for feature in model.features
        }
        features_df = build_features(
            df, model.scaler, keep=["raw", *input_columns]
        ).withColumns(model_columns)
        model_specs.append(
            (
                model.tensors,
                model.steps,
                slice(len(input_columns), len(input_columns) + len(model_columns)),
            )
        )
        input_columns += model_columns
        df = features_df.select(
            *DAY_KEY, "observed_aqi", "raw", "raw.*", *input_columns
        )

    def predict(windows: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [
                ForwardPass(tensors, windows[-steps:, feature_slice]).output
                for tensors, steps, feature_slice in model_specs
            ]
        )

    max_steps = max(model.steps for model in models.values())
    scored_df = map_windows(
        index_sequences(df, max_steps),
        input_columns,
        max_steps,
        predict,
        TARGET_COLUMNS,
    )
    scales = enumerate((name, model.aqi_scale) for name, model in models.items())
    predictions = [
        invert_scaler(col("outputs")[i], scale).alias(name)
        for i, (name, scale) in scales
    ]
    return scored_df.select(*TARGET_COLUMNS, *predictions)


def score_folds(
    unscaled_df: DataFrame, models: Mapping[int, Forecaster], plan: FoldPlan
) -> DataFrame:
    """Score each fold's validation targets with that fold's model, in a single pass.

    ``unscaled_df`` is the indexed output of ``build_unscaled_features``. The models may differ in weights and scalers.
    """
    params_by_fold = {
        fold: (model.tensors, model.scaler) for fold, model in models.items()
    }
    reference_model = next(iter(models.values()))
    features = reference_model.features

    def predict(windows: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        folds = batch["fold"].to_numpy()
        predicted = np.empty(len(batch))
        for fold in np.unique(folds):
            tensors, scaler = params_by_fold[fold]
            inputs = standardize_array(
                windows[..., folds == fold].swapaxes(1, 2), features, scaler
            ).swapaxes(1, 2)
            predicted[folds == fold] = (
                ForwardPass(tensors, inputs).output * scaler["aqi"].spread
                + scaler["aqi"].center
            )
        return predicted

    folds_df = plan.assign(unscaled_df).filter(col("fold").isin(list(models)))
    bounds = ("train_end", "val_end")
    keep = ("fold", *bounds, *TARGET_COLUMNS, "observed_aqi")
    scored_df = map_windows(
        folds_df,
        features,
        reference_model.steps,
        predict,
        keep,
        *map(col, bounds),
        within=["fold"],
    )
    return scored_df.withColumn("predicted", col("outputs")[0]).drop("outputs")


def compute_attention_profile(indexed_df: DataFrame, model: Forecaster) -> DataFrame:
    """Aggregate the model's attention weights by target season and time step. Step 1 is the oldest."""
    tensors = model.tensors

    def compute_attention(windows: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        return ForwardPass(tensors, windows).attention

    attention_df = map_windows(
        indexed_df, model.features, model.steps, compute_attention, ["target_date"]
    )
    weights_df = attention_df.select(
        season("target_date").alias("season"),
        posexplode("outputs").alias("place", "weight"),
    )
    return weights_df.groupBy("season", expr("place + 1 AS step")).agg(
        expr("count(*) AS sequences"),
        expr("avg(weight) AS mean_weight"),
        expr("min(weight) AS min_weight"),
        expr("max(weight) AS max_weight"),
    )


def compute_feature_ablation(indexed_df: DataFrame, model: Forecaster) -> DataFrame:
    """Compute the scaled MSE and mean absolute output change when each feature in turn is zeroed at every time step."""
    tensors = model.tensors

    def ablate(windows: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        # Zeroing a feature is equivalent to zeroing its weight column. The last mask zeroes nothing and is the baseline.
        masks = 1 - np.eye(windows.shape[1] + 1, windows.shape[1])
        variants = [
            tensors | {"l1_input": tensors["l1_input"] * mask} for mask in masks
        ]
        windows = np.ascontiguousarray(windows)
        return np.array([ForwardPass(variant, windows).output for variant in variants])

    outputs_df = map_windows(indexed_df, model.features, model.steps, ablate, ["y"])
    baseline_sql = f"outputs[{len(model.features)}]"
    effects_sql = ", ".join(
        f"""struct(
            '{name}' AS feature,
            avg(pow({baseline_sql} - y, 2)) AS base_mse,
            avg(pow(outputs[{i}] - y, 2)) AS mse,
            avg(abs(outputs[{i}] - {baseline_sql})) AS mean_abs_change)"""
        for i, name in enumerate(model.features)
    )
    return outputs_df.agg(expr(f"array({effects_sql}) AS effects")).select(
        inline("effects")
    )
