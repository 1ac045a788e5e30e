"""The arithmetic of the recurrent forecaster for one batch of windows, as tasks run it.

Stacked LSTM layers (Hochreiter and Schmidhuber, 1997) read a window from zero state, attention pools their outputs,
and a two-layer head gives one number. Arrays are laid out as (step, unit, window), so each gate is one block.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np

Tensors = dict[str, np.ndarray]
# Starts empty, and holds the layers' arrays for each shape of batch that has come along.
Workspace = dict[tuple, "_Layer"]


class Architecture(NamedTuple):
    """The size of a network."""

    inputs: int
    hidden: int
    layers: int = 2

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The tensors' shapes. The four blocks of rows in a layer are its input, forget, cell and output gates."""
        gates = 4 * self.hidden
        half = self.hidden // 2
        shapes = {}
        for layer in range(1, self.layers + 1):
            shapes[f"l{layer}_input"] = (
                gates,
                self.inputs if layer == 1 else self.hidden,
            )
            shapes[f"l{layer}_hidden"] = (gates, self.hidden)
            shapes[f"l{layer}_input_bias"] = shapes[f"l{layer}_hidden_bias"] = (gates,)
        head = {
            "head1": (half, self.hidden),
            "head1_bias": (half,),
            "head2": (1, half),
            "head2_bias": (1,),
        }
        return shapes | {"attention": (self.hidden,)} | head

    def flatten(self, tensors: Tensors) -> np.ndarray:
        """All tensors in one vector."""
        return np.concatenate([tensors[name].ravel() for name in self.shapes()])

    def views(self, vector: np.ndarray) -> Tensors:
        """The tensors within a vector; they change when it does."""
        tensors, start = {}, 0
        for name, shape in self.shapes().items():
            tensors[name] = vector[start : start + math.prod(shape)].reshape(shape)
            start += math.prod(shape)
        return tensors

    def initial(self, random: np.random.Generator) -> Tensors:
        """Fresh weights, uniform within one over the root of the number of units that feed them."""
        return {
            name: random.uniform(-1, 1, shape)
            / math.sqrt(self.hidden // 2 if "head2" in name else self.hidden)
            for name, shape in self.shapes().items()
        }


class Dropout(NamedTuple):
    """The shares of units silenced in training: between layers, on the pooled context and before the output."""

    layers: float = 0.0
    context: float = 0.0
    head: float = 0.0


class _Layer:
    """An LSTM layer's arrays for inputs of one ``shape``. Only in ``training`` are the gates of past steps kept.

    The arrays, and each step's views of them, are made once and serve any number of batches.
    """

    def __init__(
        self,
        name: str,
        size: int,
        shape: tuple[int, ...],
        dtype: np.dtype,
        training: bool,
    ) -> None:
        steps, width, windows = shape
        empty = partial(np.empty, dtype=dtype)
        stacked = size + width + 1
        # A step's operand stacks the previous state, the input and a 1, so that one product gives all gate sums.
        self.name = name
        self._operands = empty((steps + 1, stacked, windows))
        self._operands[0, :size], self._operands[:, -1] = 0, 1
        self.inputs, self.outputs = (
            self._operands[:-1, size:-1],
            self._operands[1:, :size],
        )
        # tanh(z) = 2 * sigmoid(2z) - 1, so that one exponential serves all four gates.
        self._signs = np.repeat(
            np.array([-1, -1, -2, -1], dtype), size * stacked
        ).reshape(4 * size, stacked)
        self._exponents = empty(self._signs.shape)
        self._one = np.ones((), dtype)
        # Every step computes in the same arrays, which so stay in the cache: the gates, then three forms of the cell.
        self._step = empty((7, size, windows))
        history = empty((steps, 6, size, windows)) if training else [None] * steps
        self._steps = list(zip(self._operands, self.outputs, history, strict=False))
        if training:
            self.d_outputs = empty((steps, size, windows))
            self._d_sums = empty((4 * size, steps, windows))
            self._by_unit = empty((stacked, steps, windows))
            past = zip(
                history.reshape(steps, -1, windows)[:, : 4 * size],
                *history.swapaxes(0, 1),
                strict=True,
            )
            self._steps_back = list(
                zip(
                    range(steps),
                    self.d_outputs,
                    self._d_sums.swapaxes(0, 1),
                    past,
                    strict=True,
                )
            )

    def forward(self, tensors: Tensors) -> np.ndarray:
        """Run over all steps of the ``inputs``, and return the ``outputs``."""
        name = self.name
        exponents = self._exponents
        one = self._one
        gates = self._step[:4].reshape(len(exponents), -1)
        worth_keeping = self._step[:6]
        admit, keep, fresh, show, retained, squashed, cell = self._step
        add = np.add
        subtract = np.subtract
        multiply = np.multiply
        bias = tensors[f"{name}_input_bias"] + tensors[f"{name}_hidden_bias"]
        np.concatenate(
            [tensors[f"{name}_hidden"], tensors[f"{name}_input"], bias[:, None]],
            1,
            exponents,
        )
        exponents *= self._signs
        cell.fill(0)
        with np.errstate(over="ignore"):
            for operand, output, kept in self._steps:
                exponents.dot(operand, gates)
                np.reciprocal(add(np.exp(gates, gates), one, gates), gates)
                subtract(add(fresh, fresh, fresh), one, fresh)
                multiply(keep, cell, retained)
                add(multiply(admit, fresh, cell), retained, cell)
                multiply(show, np.tanh(cell, squashed), output)
                if kept is not None:
                    kept[...] = worth_keeping
        return self.outputs

    def backward(self, tensors: Tensors, gradients: Tensors) -> np.ndarray:
        """Given ``d_outputs``, record the gradients of the layer's tensors and return those of its gate sums.

        These come as (gate, step and window). All of a step's work is done while its arrays are in the cache.
        """
        d_admit, d_keep, d_fresh, d_show, d_state, flow, d_cell = self._step
        name = self.name
        size = len(d_state)
        one = self._one
        d_gates = self._step[:4].reshape(4 * size, -1)
        recurrent = tensors[f"{name}_hidden"].T
        add = np.add
        subtract = np.subtract
        multiply = np.multiply
        d_state.fill(0)
        d_cell.fill(0)
        for (
            step,
            d_output,
            d_sum,
            (gates, admit, keep, fresh, show, retained, squashed),
        ) in reversed(self._steps_back):
            subtract(one, gates, d_gates)
            multiply(add(d_state, d_output, d_state), show, flow)
            multiply(d_show, multiply(flow, squashed, d_state), d_show)
            slope = subtract(one, np.square(squashed, d_state), d_state)
            add(d_cell, multiply(flow, slope, slope), d_cell)
            multiply(d_keep, multiply(d_cell, retained, d_state), d_keep)
            multiply(d_cell, admit, flow)
            multiply(d_admit, multiply(flow, fresh, d_state), d_admit)
            multiply(
                d_fresh, multiply(flow, add(fresh, one, d_state), d_state), d_fresh
            )
            d_sum[...] = d_gates
            if step:
                multiply(d_cell, keep, d_cell)
                recurrent.dot(d_gates, d_state)
        self._by_unit[...] = self._operands[:-1].swapaxes(0, 1)
        d_sums = self._d_sums.reshape(4 * size, -1)
        d_weights = d_sums @ self._by_unit.reshape(len(self._by_unit), -1).T
        gradients[f"{name}_hidden"], gradients[f"{name}_input"] = (
            d_weights[:, :size],
            d_weights[:, size:-1],
        )
        gradients[f"{name}_input_bias"] = gradients[f"{name}_hidden_bias"] = d_weights[
            :, -1
        ]
        return d_sums


class ForwardPass:
    """The network applied to ``windows``: its ``output`` per window and its ``attention`` per step and window.

    Given a ``random`` generator it is a training pass, which applies ``dropout`` and can give gradients once. Passes
    that share a ``workspace`` reuse its arrays, so only the latest of them has ``states`` and can give gradients.
    """

    def __init__(
        self,
        tensors: Tensors,
        windows: np.ndarray,
        random: np.random.Generator | None = None,
        dropout: Dropout = Dropout(),
        workspace: Workspace | None = None,
    ) -> None:
        training = random is not None
        workspace = {} if workspace is None else workspace

        def silence(
            values: np.ndarray, share: float
        ) -> tuple[np.ndarray, np.ndarray | None]:
            if not (training and share):
                return values, None
            mask = (random.random(values.shape, np.float32) >= share).astype(
                values.dtype
            )
            mask /= 1 - share
            return values * mask, mask

        self._tensors = tensors
        self._layers = []
        self.states = windows
        while f"{(name := f'l{len(self._layers) + 1}')}_input" in tensors:
            inputs, mask = silence(self.states, dropout.layers if self._layers else 0)
            kind = (
                name,
                tensors[f"{name}_hidden"].shape[1],
                inputs.shape,
                inputs.dtype,
                training,
            )
            if kind not in workspace:
                workspace[kind] = _Layer(*kind)
            layer = workspace[kind]
            layer.inputs[...] = inputs
            self._layers.append((layer, mask))
            self.states = layer.forward(tensors)
        scores = tensors["attention"] @ self.states
        raised = np.exp(scores - scores.max(axis=0))
        self.attention = raised / raised.sum(axis=0)
        context = np.einsum("sw,suw->uw", self.attention, self.states)
        self._context, self._context_mask = silence(context, dropout.context)
        head = np.maximum(
            tensors["head1"] @ self._context + tensors["head1_bias"][:, None], 0
        )
        self._head, self._head_mask = silence(head, dropout.head)
        self.output = tensors["head2"][0] @ self._head + tensors["head2_bias"]

    def gradients(self, d_output: np.ndarray) -> Tensors:
        """The gradient of every tensor, given that of the loss with respect to each output."""
        tensors = self._tensors
        d_head = _apply_dropout_mask(
            tensors["head2"].T * d_output * (self._head > 0), self._head_mask
        )
        d_context = _apply_dropout_mask(tensors["head1"].T @ d_head, self._context_mask)
        d_attention = np.einsum("suw,uw->sw", self.states, d_context)
        d_scores = self.attention * (
            d_attention - (self.attention * d_attention).sum(axis=0)
        )
        gradients = {
            "head2": (self._head @ d_output)[None],
            "head2_bias": d_output.sum(keepdims=True),
            "head1": d_head @ self._context.T,
            "head1_bias": d_head.sum(axis=1),
            "attention": np.einsum("suw,sw->u", self.states, d_scores),
        }
        layer, mask = self._layers.pop()
        np.multiply(self.attention[:, None], d_context, layer.d_outputs)
        layer.d_outputs += tensors["attention"][:, None] * d_scores[:, None]
        d_sums = layer.backward(tensors, gradients)
        while self._layers:
            d_inputs = tensors[f"{layer.name}_input"].T @ d_sums
            layer, own_mask = self._layers.pop()
            by_unit = layer.d_outputs.swapaxes(0, 1)
            by_unit[...] = d_inputs.reshape(by_unit.shape)
            _apply_dropout_mask(layer.d_outputs, mask)
            d_sums = layer.backward(tensors, gradients)
            mask = own_mask
        return gradients


def _apply_dropout_mask(values: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
    """Apply a dropout mask in place, if there is one."""
    return values if mask is None else np.multiply(values, mask, values)


def extract_windows(rows: np.ndarray, ends: np.ndarray, steps: int) -> np.ndarray:
    """From a matrix of consecutive rows, the windows of ``steps`` rows that end at the positions ``ends``."""
    return rows.take(np.arange(1 - steps, 1)[:, None] + ends, axis=0).transpose(0, 2, 1)


def get_window_row_indices(ends: np.ndarray, steps: int) -> np.ndarray:
    """The positions, in order, of the rows within any window of ``steps`` rows that ends at one of ``ends``."""
    is_read = np.zeros(ends.max() + 1, bool)
    for back in range(steps):
        is_read[ends - back] = True
    return np.flatnonzero(is_read)


def split_into_chunks(positions: np.ndarray, size: int) -> list[np.ndarray]:
    """``positions`` in pieces of ``size``; the last may be shorter."""
    return [positions[start : start + size] for start in range(0, len(positions), size)]
