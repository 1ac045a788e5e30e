"""Processing a chunk touches only the rows referenced by its windows."""

import tracemalloc

import numpy as np
import pyarrow as pa
from plumecast.model.network import get_window_row_indices


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_overlapping_windows_read_each_row_once():
    assert get_window_row_indices(np.array([9, 2, 3]), 3).tolist() == [
        0,
        1,
        2,
        3,
        7,
        8,
        9,
    ]
