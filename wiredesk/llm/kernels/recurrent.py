"""Bidirectional GRU and LSTM layers, with backpropagation through time and the Adam optimizer.

Both directions are computed together along a leading axis of length 2. Within a time step, arrays
have shape (direction, unit, batch), so each gate is one contiguous block per direction.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.multiply(values, 0.5, out=out)
    np.tanh(result, out=result)
    result *= 0.5
    result += 0.5
    return result


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    result = logits - logits.max(axis, keepdims=True)
    np.exp(result, out=result)
    result /= result.sum(axis, keepdims=True)
    return result


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample variance-preserving (LeCun normal) weights, using the last axis as the fan-in."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def _gru_step(sums, hidden, memory):
    sigmoid(sums[:2], out=sums[:2])
    reset_gate, update_gate, candidate, hidden_proj = sums
    candidate += reset_gate * hidden_proj
    np.tanh(candidate, out=candidate)
    gated_delta = hidden - candidate
    gated_delta *= update_gate
    return (
        candidate + gated_delta,
        memory,
        (reset_gate, update_gate, candidate, hidden_proj, gated_delta),
    )


def _gru_gradient(d_hidden, d_memory, trace):
    reset_gate, update_gate, candidate, hidden_proj, gated_delta = trace
    d_candidate = d_hidden * (1 - update_gate) * (1 - candidate**2)
    d_sums = [
        d_candidate * hidden_proj * reset_gate * (1 - reset_gate),
        d_hidden * gated_delta * (1 - update_gate),
        d_candidate,
        d_candidate * reset_gate,
    ]
    return d_sums, d_hidden * update_gate, d_memory


def _lstm_step(sums, hidden, memory):
    (in_gate, forget_gate, out_gate), candidate = sigmoid(sums[:3]), np.tanh(sums[3])
    new_memory = forget_gate * memory + in_gate * candidate
    tanh_memory = np.tanh(new_memory)
    return (
        out_gate * tanh_memory,
        new_memory,
        (in_gate, forget_gate, out_gate, candidate, memory, tanh_memory),
    )


def _lstm_gradient(d_hidden, d_memory, trace):
    in_gate, forget_gate, out_gate, candidate, memory, tanh_memory = trace
    d_memory = d_memory + d_hidden * out_gate * (1 - tanh_memory**2)
    d_sums = [
        d_memory * candidate * in_gate * (1 - in_gate),
        d_memory * memory * forget_gate * (1 - forget_gate),
        d_hidden * tanh_memory * out_gate * (1 - out_gate),
        d_memory * in_gate * (1 - candidate**2),
    ]
    return d_sums, 0.0, d_memory * forget_gate


class Bidirectional(NamedTuple):
    """A bidirectional recurrent layer type. Its weights are stored under the ``cell`` key.

    One matrix product per time step computes four pre-activations per unit from the input, the
    previous hidden state and a bias. ``reads_input`` and ``reads_state`` flag which of the four
    are connected to the input and to the hidden state.
    """

    reads_input: tuple[bool, ...]
    reads_state: tuple[bool, ...]
    step: Callable
    gradient: Callable

    def initial(self, rng: np.random.Generator, features: int, units: int) -> Weights:
        """Initialize weights for ``units`` hidden units in each direction."""
        cell = init_weights(rng, 2, 4 * units, features + units + 1)
        return {"cell": cell * self._wiring(features, units)}

    def forward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        """Map inputs (step, batch, feature) to both directions' hidden states (step, unit, batch).

        The state is zeroed wherever ``mask`` is 0, so padding has no effect. Pass an empty ``tape``
        to record the intermediate values needed by ``backward``.
        """
        steps, batch_size, features = inputs.shape
        units = weights["cell"].shape[1] // 4
        states = np.empty((steps, 2, units, batch_size), inputs.dtype)
        operands = np.ones((2, features + units + 1, batch_size), inputs.dtype)
        hidden, memory = operands[:, features:-1], 0.0
        hidden.fill(0)
        for t, step_mask in enumerate(np.stack([mask, mask[::-1]], axis=1)[:, :, None]):
            operands[0, :features], operands[1, :features] = (
                inputs[t].T,
                inputs[-1 - t].T,
            )
            sums = (
                (weights["cell"] @ operands)
                .reshape(2, 4, units, batch_size)
                .swapaxes(0, 1)
            )
            state, memory, trace = self.step(sums, hidden, memory)
            if tape is not None:
                tape.append((operands.copy(), step_mask, trace))
            states[t, 0], states[-1 - t, 1] = np.multiply(state, step_mask, out=hidden)
            memory = memory * step_mask
        return states.reshape(steps, 2 * units, batch_size)

    def backward(
        self, weights: Weights, tape: list, d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate the state gradients and return the weight and input gradients."""
        cell, (steps, _, batch_size) = weights["cell"], d_states.shape
        units = cell.shape[1] // 4
        features = cell.shape[2] - units - 1
        d_outputs = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)
        d_cell = np.zeros_like(cell)
        d_hidden = 0.0
        d_memory = 0.0
        d_inputs = np.empty((steps, 2, features, batch_size), d_states.dtype)
        for t, (operands, step_mask, trace) in reversed(list(enumerate(tape))):
            d_sums, d_hidden, d_memory = self.gradient(
                (d_hidden + d_outputs[t]) * step_mask, d_memory * step_mask, trace
            )
            d_product = np.concatenate(d_sums, axis=1)
            d_cell += d_product @ operands.mT
            d_operands = cell.mT @ d_product
            d_inputs[t], d_hidden = (
                d_operands[:, :features],
                d_hidden + d_operands[:, features:-1],
            )
        gradients = {"cell": d_cell * self._wiring(features, units)}
        return gradients, (d_inputs[:, 0] + d_inputs[::-1, 1]).mT

    def _wiring(self, features: int, units: int) -> np.ndarray:
        block_mask = np.array([self.reads_input, self.reads_state, [True] * 4]).T
        return block_mask.repeat(units, axis=0).repeat([features, units, 1], axis=1)


GRU = Bidirectional(
    (True, True, True, False), (True, True, False, True), _gru_step, _gru_gradient
)
LSTM = Bidirectional((True,) * 4, (True,) * 4, _lstm_step, _lstm_gradient)


class Adam:
    """Adam (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to zero."""

    def __init__(self, weights: Weights, lr: float, steps: int) -> None:
        self._weights = weights
        self._rate = lr
        self._steps = steps
        self._done = 0
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def update(self, gradients: Weights) -> None:
        """Clip the gradients to a global norm of 1 and apply one optimizer step."""
        lr = self._rate * (1 - self._done / self._steps)
        self._done += 1
        lr *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        for name, gradient in gradients.items():
            clipped = gradient / max(norm, 1.0)
            exp_avg, exp_avg_sq = self._moments.get(name, (0.0, 0.0))
            exp_avg = 0.9 * exp_avg + 0.1 * clipped
            exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * clipped**2
            self._moments[name] = exp_avg, exp_avg_sq
            self._weights[name] -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> np.ndarray:
    """Sum ``values`` by row index, which gives the table gradient of an embedding lookup."""
    columns = values.reshape(row_indices.size, -1).T
    sums = [np.bincount(row_indices.ravel(), column, row_count) for column in columns]
    return np.stack(sums, axis=1).astype(values.dtype)
