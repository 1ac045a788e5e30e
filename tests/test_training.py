"""Tests for sharded training: convergence, reproducibility, recovery from interruptions and model persistence."""

import math
import re
from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumecast.columns import FEATURES
from plumecast.errors import MissingInputError, ModelError
from plumecast.model.forecaster import load_model
from plumecast.model.scoring import score_sequences
from plumecast.operators.scaling import Scale
from plumecast.operators.sequences import index_sequences, split_sequences
from plumecast.sources.store import Store
from tests.building import copy_tables, day, write_tables
from tests.comparing import run_sql_definition, run_sql


def read_stored_table(spark, base_dir, name):
    return Store(spark, f"{base_dir}/{name}").read()


def assert_same_weights(actual, expected):
    for name, tensor in actual.tensors.items():
        np.testing.assert_array_equal(tensor, expected.tensors[name])


@pytest.fixture(scope="module")
def sample_sequences(sample_dir):
    sequences = run_sql_definition(sample_dir, "sliding_sequences").to_pandas()
    return sequences.assign(
        last=[window[-1][FEATURES.index("aqi")] for window in sequences.x]
    )


def write_series_tables(data_dir, aqi_values, num_cities=1):
    air_rows = [
        (f"城{city}", day(offset), *[None] * 6, aqi)
        for city in range(num_cities)
        for offset, aqi in enumerate(aqi_values)
    ]
    return write_tables(data_dir, daily_air=air_rows, daily_weather=[])


@pytest.mark.parametrize(
    ("table", "sql", "error", "message"),
    [
        (
            "model_weights",
            "FROM model_weights WHERE tensor NOT LIKE 'l2%'",
            ModelError,
            "missing .* l2_hidden",
        ),
        (
            "model_weights",
            "SELECT * REPLACE (list_reverse(dims) AS dims) FROM model_weights",
            ModelError,
            "shape",
        ),
        (
            "model_weights",
            "SELECT * REPLACE (weights[2:] AS weights) FROM model_weights",
            ModelError,
            "weights for",
        ),
        (
            "model_weights",
            "FROM model_weights WHERE model_name <> 'current'",
            MissingInputError,
            "model_weights",
        ),
        (
            "model_scalers",
            "FROM model_scalers WHERE feature <> 'co'",
            ModelError,
            "lacks co",
        ),
        (
            "model_scalers",
            "SELECT * REPLACE (spread * 0 AS spread) FROM model_scalers",
            ModelError,
            "spread 0",
        ),
        (
            "model_scalers",
            "FROM model_scalers WHERE model_name <> 'current'",
            MissingInputError,
            "model_scalers",
        ),
    ],
)
def test_load_model_rejects_corrupt_or_missing_model(
    spark, odd_dir, tmp_path, table, sql, error, message
):
    copy_tables(odd_dir, tmp_path, "model_weights", "model_scalers")
    pq.write_table(run_sql(odd_dir, sql), tmp_path / f"{table}.parquet")
    with pytest.raises(error, match=message):
        load_model(spark, str(tmp_path))
