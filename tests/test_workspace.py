"""Tests for reusing workspace buffers across batches."""

import numpy as np
import pytest
from plumecast.model import network
from plumecast.model.network import Architecture, Dropout, ForwardPass


@pytest.mark.parametrize("layers", [1, 3])
def test_reused_and_fresh_workspaces_give_identical_results(layers):
    rng = np.random.default_rng(0)
    architecture = Architecture(3, 6, layers)
    workspace = {}

    def compute_output_and_gradients(tensors, windows, buffers):
        forward = ForwardPass(
            tensors, windows, np.random.default_rng(1), Dropout(0.2, 0.3, 0.2), buffers
        )
        return np.append(
            forward.output, architecture.flatten(forward.gradients(forward.output))
        )

    for batch_size in (7, 7, 1, 7):
        inputs = architecture.initial(rng), rng.normal(size=(5, 3, batch_size))
        np.testing.assert_array_equal(
            compute_output_and_gradients(*inputs, workspace),
            compute_output_and_gradients(*inputs, None),
        )
