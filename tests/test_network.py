"""Tests for the network's forward pass and gradients, without Spark."""

import math
from dataclasses import replace

import numpy as np
import pytest
from plumecast.model.network import Architecture, Dropout, ForwardPass, extract_windows
from tests import by_hand


@pytest.mark.parametrize("layers", [1, 2, 3])
def test_forward_pass_matches_reference_implementation(layers):
    rng = np.random.default_rng(layers)
    tensors = Architecture(3, 5, layers).initial(rng)
    rows = rng.normal(size=(9, 3)) * 4
    forward_pass = ForwardPass(tensors, extract_windows(rows, np.array([5, 8]), 6))
    for i, window in enumerate([rows[0:6], rows[3:9]]):
        expected_output, expected_attention = by_hand.run_forward_pass(tensors, window)
        assert forward_pass.output[i] == pytest.approx(expected_output, abs=1e-14)
        assert forward_pass.attention[:, i] == pytest.approx(
            expected_attention, abs=1e-14
        )


@pytest.mark.filterwarnings("error")
def test_extreme_inputs_saturate_instead_of_overflowing():
    rng = np.random.default_rng(0)
    forward_pass = ForwardPass(
        Architecture(3, 4).initial(rng), rng.normal(size=(5, 3, 8)) * 1e9
    )
    assert np.isfinite(forward_pass.output).all()


@pytest.mark.parametrize("dropout", [Dropout(), Dropout(0.2, 0.3, 0.2)])
def test_gradients_match_finite_differences(dropout):
    rng = np.random.default_rng(3)
    architecture = Architecture(3, 6)
    weights = architecture.flatten(architecture.initial(rng)) * 3
    windows = rng.normal(size=(5, 3, 7))
    grad_output = rng.normal(size=7)

    def forward(flat_weights):
        return ForwardPass(
            architecture.views(flat_weights), windows, np.random.default_rng(1), dropout
        )

    perturbations = np.eye(len(weights)) * 1e-6
    expected = [
        (forward(weights + delta).output - forward(weights - delta).output)
        @ grad_output
        / 2e-6
        for delta in perturbations
    ]
    gradients = forward(weights).gradients(grad_output)
    assert all(np.abs(gradient).max() > 1e-4 for gradient in gradients.values())
    np.testing.assert_allclose(architecture.flatten(gradients), expected, atol=1e-7)
