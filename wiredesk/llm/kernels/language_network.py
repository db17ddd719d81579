"""A bidirectional GRU that predicts language probabilities for each byte of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wiredesk.llm.kernels.arrays import (
    Windows,
    sliding_windows,
    batch_slices,
    get_string_buffers,
)
from wiredesk.llm.kernels.recurrent import (
    GRU,
    Adam,
    Weights,
    init_weights,
    softmax,
    sum_by_row,
)

WINDOW_BYTES = 64
_EMBEDDING_SIZE = 5
_TRAINING_WINDOWS = 64
_SCORING_WINDOWS = 1024
_LEARNING_RATE = 0.03


def train(
    texts: pa.Array,
    labels: np.ndarray,
    num_classes: int,
    hidden_size: int,
    steps: int,
    seed: int,
) -> Weights:
    """Train on random windows of non-empty texts, using each text's label for all of its bytes."""
    rng = np.random.default_rng(seed)
    weights = GRU.initial(rng, _EMBEDDING_SIZE, hidden_size) | {
        "embedding": rng.standard_normal((256, _EMBEDDING_SIZE), np.float32) * 0.3,
        "output": init_weights(rng, num_classes, 2 * hidden_size),
        "output_bias": np.zeros((num_classes, 1), np.float32),
    }
    data, offsets = get_string_buffers(texts)
    optimizer = Adam(weights, _LEARNING_RATE, steps)
    for _ in range(steps):
        text_idx = rng.integers(len(texts), size=_TRAINING_WINDOWS)
        lengths = np.minimum(offsets[text_idx + 1] - offsets[text_idx], WINDOW_BYTES)
        starts = rng.integers(
            offsets[text_idx], offsets[text_idx + 1] - lengths, endpoint=True
        )
        byte_ids, mask = Windows(text_idx, starts, lengths).read(data)
        optimizer.update(_gradients(weights, byte_ids, mask, labels[text_idx]))
    return weights


def predict_mean_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return each text's class probabilities averaged over its bytes, or zeros if it is empty."""
    sums = np.zeros((len(texts), len(weights["output"])))
    for windows, mask, probabilities in _predict_batches(
        weights, *get_string_buffers(texts)
    ):
        window_sums = np.einsum("scw,sw->cw", probabilities, mask).T
        sums += sum_by_row(windows.owners, window_sums, len(texts))
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)


def predict_byte_labels(weights: Weights, texts: pa.Array) -> list[np.ndarray]:
    """Return the most likely class of each byte, as one array per text."""
    data, offsets = get_string_buffers(texts)
    labels = [
        probabilities.argmax(axis=1).T[mask.T > 0]
        for _, mask, probabilities in _predict_batches(weights, data, offsets)
    ]
    return np.split(np.concatenate([np.zeros(0, np.int64), *labels]), offsets[1:-1])


def _predict_batches(
    weights: Weights, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[Windows, np.ndarray, np.ndarray]]:
    """Yield (windows, padding mask, probabilities) for each consecutive batch of windows."""
    windows = sliding_windows(offsets, WINDOW_BYTES, WINDOW_BYTES)
    for batch in map(
        windows.select, batch_slices(len(windows.owners), _SCORING_WINDOWS)
    ):
        byte_ids, mask = batch.read(data)
        yield batch, mask, _forward(weights, byte_ids, mask)[1]


def _forward(
    weights: Weights, byte_ids: np.ndarray, mask: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    states = GRU.forward(
        weights, weights["embedding"].take(byte_ids, axis=0), mask, tape
    )
    return states, softmax(weights["output"] @ states + weights["output_bias"], axis=1)


def _gradients(
    weights: Weights, byte_ids: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the cross-entropy loss, averaged over all non-padding positions."""
    tape: list = []
    states, d_logits = _forward(weights, byte_ids, mask, tape)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= mask[:, None] / mask.sum()
    gradients, d_inputs = GRU.backward(weights, tape, weights["output"].T @ d_logits)
    return gradients | {
        "embedding": sum_by_row(byte_ids, d_inputs, len(weights["embedding"])),
        "output": (d_logits @ states.mT).sum(axis=0),
        "output_bias": d_logits.sum(axis=(0, 2))[:, None],
    }
