"""Test recurrent layers against reference loops and finite differences, plus sliding windows."""

import numpy as np
import pytest

from wiredesk.llm.kernels import block_network, language_network, toxicity_network
from wiredesk.llm.kernels.arrays import sliding_windows
from wiredesk.llm.kernels.recurrent import GRU, LSTM

MASK = (np.arange(5)[:, None] < np.array([5, 3, 1])).astype(float)


def numerical_gradients(loss, values, step=1e-6):
    result = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        original = values[index]
        values[index] = original + step
        loss_plus = loss()
        values[index] = original - step
        result[index], values[index] = (loss_plus - loss()) / (2 * step), original
    return result


def assert_gradients(loss, weights, gradients):
    """Check gradients numerically. Zero weights are disconnected and must have zero gradient."""
    for name, gradient in gradients.items():
        expected = numerical_gradients(loss, weights[name]) * (weights[name] != 0)
        np.testing.assert_allclose(gradient, expected, atol=1e-7, err_msg=name)


def create_float64_weights(layer, rng, **shapes):
    cell = layer.initial(rng, features=4, units=3)["cell"].astype(float)
    return {"cell": cell} | {
        name: rng.standard_normal(shape) for name, shape in shapes.items()
    }


@pytest.mark.parametrize("layer", [GRU, LSTM], ids=["gru", "lstm"])
def test_backpropagation_through_time(layer):
    rng, tape = np.random.default_rng(0), []
    weights = create_float64_weights(layer, rng, inputs=(5, 3, 4), target=(5, 6, 3))
    layer.forward(weights, weights["inputs"], MASK, tape)
    gradients, d_inputs = layer.backward(weights, tape, weights["target"])

    def loss():
        return (
            layer.forward(weights, weights["inputs"], MASK) * weights["target"]
        ).sum()

    assert_gradients(loss, weights, gradients | {"inputs": d_inputs})


@pytest.mark.parametrize("layer", [GRU, LSTM], ids=["gru", "lstm"])
def test_padding_does_not_affect_hidden_states(layer):
    weights = create_float64_weights(layer, np.random.default_rng(0), inputs=(5, 3, 4))
    padded = layer.forward(weights, weights["inputs"], MASK)
    unpadded = layer.forward(weights, weights["inputs"][:3, 1:2], MASK[:3, 1:2])
    np.testing.assert_allclose(padded[:3, :, 1:2], unpadded)


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def reference_hidden_states(layer, cell, sequence):
    """Compute one sequence's bidirectional states step by step with the standard equations."""

    def run_direction(matrix, vectors):
        hidden = cell_state = np.zeros(len(matrix) // 4)
        for vector in vectors:
            a, b, c, d = np.split(matrix @ np.concatenate([vector, hidden, [1]]), 4)
            if layer is GRU:
                hidden = sigmoid(b) * hidden + (1 - sigmoid(b)) * np.tanh(
                    c + sigmoid(a) * d
                )
            else:
                cell_state = sigmoid(b) * cell_state + sigmoid(a) * np.tanh(d)
                hidden = sigmoid(c) * np.tanh(cell_state)
            yield hidden

    backward_states = list(run_direction(cell[1], sequence[::-1]))[::-1]
    return np.hstack([list(run_direction(cell[0], sequence)), backward_states])


def unpad_sequences(inputs):
    return [
        inputs[: int(length), index] for index, length in enumerate(MASK.sum(axis=0))
    ]


def test_toxicity_logits_match_reference():
    shapes = {"inputs": (5, 3, 4), "attention": 6, "output": 6, "output_bias": 1}
    weights = create_float64_weights(GRU, np.random.default_rng(1), **shapes)
    logits, *_ = toxicity_network._forward(weights, weights["inputs"], MASK)
    for logit, sequence in zip(logits, unpad_sequences(weights["inputs"]), strict=True):
        states = reference_hidden_states(GRU, weights["cell"], sequence)
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        assert logit == pytest.approx(
            pooled @ weights["output"] + weights["output_bias"][0]
        )


def test_byte_probabilities_match_reference():
    rng = np.random.default_rng(1)
    weights = create_float64_weights(
        GRU, rng, embedding=(7, 4), output=(2, 6), output_bias=(2, 1)
    )
    symbols = rng.integers(7, size=MASK.shape)
    _, probabilities = language_network._forward(weights, symbols, MASK)
    for actual, sequence in zip(
        unpad_sequences(probabilities.mT), unpad_sequences(symbols)
    ):
        states = reference_hidden_states(
            GRU, weights["cell"], weights["embedding"][sequence]
        )
        exp_logits = np.exp(states @ weights["output"].T + weights["output_bias"].T)
        np.testing.assert_allclose(
            actual, exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )


def test_block_logits_match_reference():
    weights = create_float64_weights(
        LSTM, np.random.default_rng(1), inputs=(5, 3, 4), output=6, direct=4
    )
    _, logits = block_network._forward(weights, weights["inputs"], MASK)
    for actual, sequence in zip(
        unpad_sequences(logits), unpad_sequences(weights["inputs"])
    ):
        states = reference_hidden_states(LSTM, weights["cell"], sequence)
        np.testing.assert_allclose(
            actual, states @ weights["output"] + sequence @ weights["direct"]
        )


def test_attention_pooling_gradients():
    shapes = {"inputs": (5, 3, 4), "attention": 6, "output": 6, "output_bias": 1}
    weights = create_float64_weights(GRU, np.random.default_rng(0), **shapes)
    labels = np.array([1, 0, 1])
    gradients, d_inputs = toxicity_network._gradients(
        weights, weights["inputs"], MASK, labels
    )

    def loss():
        logits, *_ = toxicity_network._forward(weights, weights["inputs"], MASK)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    assert_gradients(loss, weights, gradients | {"inputs": d_inputs})


def test_byte_classification_gradients():
    rng = np.random.default_rng(0)
    classes = np.array([1, 0, 1])
    weights = create_float64_weights(
        GRU, rng, embedding=(7, 4), output=(2, 6), output_bias=(2, 1)
    )
    symbols = rng.integers(7, size=MASK.shape)

    def loss():
        _, probabilities = language_network._forward(weights, symbols, MASK)
        return -(np.log(probabilities[:, classes, range(3)]) * MASK).sum() / MASK.sum()

    assert_gradients(
        loss, weights, language_network._gradients(weights, symbols, MASK, classes)
    )


def test_sliding_windows_fully_cover_each_text():
    windows = sliding_windows(np.array([0, 0, 2, 6, 14]), size=4, stride=3)
    assert list(zip(*windows)) == [
        (1, 0, 2),
        (2, 2, 4),
        (3, 6, 4),
        (3, 9, 4),
        (3, 12, 2),
    ]
