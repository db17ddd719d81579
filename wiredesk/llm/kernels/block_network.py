"""A bidirectional LSTM that classifies each block of a page as main text or boilerplate.

Each block's feature vector encodes its tag path, hashed words, size and position
(based on Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wiredesk.llm.kernels.arrays import (
    Windows,
    hash_strings,
    lengths_to_offsets,
    split_words,
)
from wiredesk.llm.kernels.blocks import CUE_BITS, PATH_BITS, Block
from wiredesk.llm.kernels.layouts import LabelledPage
from wiredesk.llm.kernels.recurrent import LSTM, Adam, Weights, init_weights, sigmoid

_WORD_BUCKETS = 32
_TRAINING_PAGES = 48
_TRAINING_BLOCKS = 32
_MAX_BATCH_BLOCKS = 20_000
_LEARNING_RATE = 0.02
# Fraction of training pages with cue features zeroed, so the model also learns text and structure.
_CUE_DROPOUT = 0.1


def train(
    pages: list[LabelledPage], hidden_size: int, steps: int, seed: int
) -> Weights:
    """Train on non-empty pages. For long pages, backpropagate through a random window of blocks."""
    rng = np.random.default_rng(seed)
    features, offsets = _build_feature_matrix([blocks for blocks, _ in pages])
    labels = np.concatenate([labels for _, labels in pages]).astype(np.float32)
    weights = LSTM.initial(rng, features.shape[1], hidden_size) | {
        "output": init_weights(rng, 2 * hidden_size),
        "direct": np.zeros(features.shape[1], np.float32),
    }
    optimizer = Adam(weights, _LEARNING_RATE, steps)
    for _ in range(steps):
        page_ids = rng.integers(len(pages), size=_TRAINING_PAGES)
        lengths = np.minimum(
            offsets[page_ids + 1] - offsets[page_ids], _TRAINING_BLOCKS
        )
        starts = rng.integers(
            offsets[page_ids], offsets[page_ids + 1] - lengths, endpoint=True
        )
        batch = Windows(page_ids, starts, lengths)
        tape = []
        inputs, mask = batch.read(features)
        inputs[:, rng.random(_TRAINING_PAGES) < _CUE_DROPOUT, :CUE_BITS] = 0
        states, logits = _forward(weights, inputs, mask, tape)
        d_logits = (sigmoid(logits) - batch.read(labels)[0]) * mask / mask.sum()
        gradients, _ = LSTM.backward(
            weights, tape, weights["output"][:, None] * d_logits[:, None]
        )
        gradients["output"] = np.einsum("sup,sp->u", states, d_logits)
        gradients["direct"] = np.einsum("spf,sp->f", inputs, d_logits)
        optimizer.update(gradients)
    return weights


def classify(weights: Weights, pages: list[list[Block]]) -> list[np.ndarray]:
    """Return a boolean mask of main-text blocks per page. Each page is one full sequence."""
    features, offsets = _build_feature_matrix(pages)
    is_main = np.zeros(len(features), bool)
    block_indices = np.arange(len(features))
    for batch in _batch_by_length(offsets):
        row_indices, mask = batch.read(block_indices)
        _, logits = _forward(weights, features[row_indices], mask)
        is_main[row_indices[mask > 0]] = logits[mask > 0] > 0
    return np.split(is_main, offsets[1:-1])


def _batch_by_length(offsets: np.ndarray) -> Iterator[Windows]:
    lengths = np.diff(offsets)
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        page_ids, remaining = np.split(
            remaining, [max(1, _MAX_BATCH_BLOCKS // lengths[remaining[0]])]
        )
        yield Windows(page_ids, offsets[page_ids], lengths[page_ids])


def _forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    states = LSTM.forward(weights, inputs, mask, tape)
    return states, weights["output"] @ states + inputs @ weights["direct"]


def _build_feature_matrix(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the row offsets of the pages."""
    blocks = [block for page in pages for block in page]
    path_bytes = -(-PATH_BITS // 8)
    packed = b"".join(
        block.element.path.to_bytes(path_bytes, "little") for block in blocks
    )
    packed = np.frombuffer(packed, np.uint8).reshape(-1, path_bytes)
    paths = np.unpackbits(packed, axis=1, count=PATH_BITS, bitorder="little").astype(
        np.float32
    )
    # Scale up the cue features, which are far more informative than any single tag or name.
    paths[:, :CUE_BITS] *= 3
    paths[:, CUE_BITS:] *= 0.3

    words = split_words(pa.array([block.text for block in blocks], pa.large_string()))
    buckets = (hash_strings(words.vocabulary) % _WORD_BUCKETS).astype(np.int64)[
        words.ids
    ]
    word_counts = np.diff(words.offsets)
    flat_indices = np.arange(len(blocks)).repeat(word_counts) * _WORD_BUCKETS + buckets
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)

    layout_features = np.array(
        [features for page in pages for features in _extract_layout_features(page)]
    ).reshape(-1, 6)
    columns = [
        paths,
        bag_of_words / (word_counts[:, None] + 4),
        np.log1p(word_counts) / 2,
        layout_features,
    ]
    return np.column_stack(columns).astype(np.float32), lengths_to_offsets(
        [len(page) for page in pages]
    )


def _extract_layout_features(page: list[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's link density, position relative to the previous one and inset features."""
    for prev_block, block in zip(page[:1] + page, page):
        depth_delta = block.element.depth - prev_block.element.depth
        is_sibling = block.element.parent is prev_block.element.parent
        inset = block.element.inset
        inset_features = (0, 0, 0)
        if inset:
            inset_features = (
                2,
                math.log(inset.characters / 150),
                inset is prev_block.element.inset,
            )
        yield 2 * block.link_share, is_sibling, max(
            -1, min(depth_delta / 2, 1)
        ), *inset_features
