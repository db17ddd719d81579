"""A bidirectional GRU with attention pooling that scores overlapping word windows for toxicity.

Each word is represented by a whole-word embedding and the sum of its character n-gram embeddings,
which generalizes to spellings not seen in training. Both use one hashed embedding table. A text's
score is the maximum over its windows, so training only needs document-level labels.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiredesk.llm.kernels.arrays import (
    Windows,
    TokenizedTexts,
    sliding_windows,
    hash_strings,
    release_memory,
    batch_slices,
    sorted_unique,
    split_words,
    get_string_buffers,
)
from wiredesk.llm.kernels.recurrent import (
    GRU,
    Adam,
    Weights,
    init_weights,
    sigmoid,
    softmax,
    sum_by_row,
)

WINDOW_WORDS = 64
STRIDE_WORDS = 48
_NGRAM_BYTES = (4, 5, 6, 8)
_TABLE_BITS = 20
_EMBEDDING_SIZE = 4
_TRAINING_TEXTS = 32
_SCORING_WINDOWS = 512
_WORD_BATCH_SIZE = 4096
_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.2
_WORD_DROPOUT = 0.3
_STANDARD_ERRORS = 2.5
_INITIAL_SCALE = 0.25
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class _SubwordIndex(NamedTuple):
    """Embedding table rows for words and for the n-grams starting at each of their bytes.

    Row 0 is an all-zero padding row, used for n-grams that would extend past the end of a word.
    """

    word_rows: np.ndarray
    ngram_rows: np.ndarray
    offsets: np.ndarray

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with the sum of its n-gram embeddings."""
        per_byte = sum(table.take(rows, axis=0) for rows in self.ngram_rows)
        return np.hstack(
            [table[self.word_rows], np.add.reduceat(per_byte, self.offsets[:-1])]
        )

    def add_to(
        self, table: np.ndarray, word_deltas: np.ndarray, ngram_deltas: np.ndarray
    ) -> None:
        """Scatter-add each word's deltas to its whole-word row and its n-gram rows, in place."""
        np.add.at(table, self.word_rows, word_deltas)
        per_byte = ngram_deltas.repeat(np.diff(self.offsets), axis=0)
        for column, values in zip(table.T, per_byte.T):
            np.add.at(
                column, self.ngram_rows.ravel(), np.tile(values, len(self.ngram_rows))
            )
        table[0] = 0


def train(
    texts: pa.Array, is_toxic: np.ndarray, units: int, steps: int, seed: int
) -> Weights | None:
    """Train on each text's highest-scoring window. Return None if either class has no words."""
    rng = np.random.default_rng(seed)
    words = _tokenize(texts)
    release_memory()
    weights = GRU.initial(rng, 2 * _EMBEDDING_SIZE, units) | {
        "table": _init_embeddings(words, is_toxic),
        "attention": np.zeros(2 * units, np.float32),
        "output": init_weights(rng, 2 * units),
        "output_bias": np.zeros(1, np.float32),
    }
    windows = sliding_windows(words.offsets, WINDOW_WORDS, STRIDE_WORDS)
    nonempty_ids = np.unique(windows.owners)
    ids_by_class = [
        nonempty_ids[is_toxic[nonempty_ids] == label] for label in (False, True)
    ]
    if not all(map(len, ids_by_class)):
        return None

    optimizer = Adam(weights, _LEARNING_RATE, steps)
    for _ in range(steps):
        sampled_ids = [
            rng.choice(text_ids, _TRAINING_TEXTS // 2) for text_ids in ids_by_class
        ]
        top_windows = _select_most_toxic_windows(
            weights, words, windows.select(np.isin(windows.owners, sampled_ids))
        )
        subwords, local_ids, mask = _encode_windows(words, top_windows)
        # Dropout on whole-word embeddings forces the model to learn from character n-grams too.
        dropout_mask = np.ones((*local_ids.shape, 2 * _EMBEDDING_SIZE), np.float32)
        dropout_mask[rng.random(local_ids.shape) < _WORD_DROPOUT, :_EMBEDDING_SIZE] = 0
        inputs = subwords.vectors(weights["table"])[local_ids] * dropout_mask
        gradients, d_inputs = _gradients(
            weights, inputs, mask, is_toxic[top_windows.owners]
        )
        optimizer.update(gradients)
        # Use plain SGD for embeddings, since Adam would update rare words as much as frequent ones.
        d_embeddings = sum_by_row(
            local_ids, d_inputs * dropout_mask, len(subwords.word_rows)
        )
        subwords.add_to(
            weights["table"], *np.hsplit(-_EMBEDDING_LEARNING_RATE * d_embeddings, 2)
        )
    return weights


def score(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
    words = _tokenize(texts)
    embeddings = np.empty((len(words.vocabulary), 2 * _EMBEDDING_SIZE), np.float32)
    for batch in batch_slices(len(embeddings), _WORD_BATCH_SIZE):
        embeddings[batch] = _build_subword_index(words.vocabulary[batch]).vectors(
            weights["table"]
        )
    windows = sliding_windows(words.offsets, WINDOW_WORDS, STRIDE_WORDS)
    max_logits = np.full(len(texts), -np.inf)
    for window_batch in map(
        windows.select, batch_slices(len(windows.owners), _SCORING_WINDOWS)
    ):
        ids, mask = window_batch.read(words.ids)
        logits, *_ = _forward(weights, embeddings.take(ids, axis=0), mask)
        np.maximum.at(max_logits, window_batch.owners, logits.astype(max_logits.dtype))
    return sigmoid(max_logits)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = [
        text.translate(_PUNCTUATION_TO_SPACE).lower()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = split_words(pa.array(normalized, pa.large_binary()).view(pa.large_string()))
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def _build_subword_index(vocabulary: pa.Array) -> _SubwordIndex:
    boundary = pa.scalar(" ", vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(boundary, vocabulary, boundary, separator)
    )
    packed_bytes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1).copy()
    remaining_bytes = offsets[1:].repeat(np.diff(offsets)) - np.arange(len(data))
    ngram_rows = [
        _hash_to_bucket(packed_bytes & np.uint64(256**size - 1))
        * (remaining_bytes >= size)
        for size in _NGRAM_BYTES
    ]
    return _SubwordIndex(
        _hash_to_bucket(hash_strings(vocabulary)), np.stack(ngram_rows), offsets
    )


def _hash_to_bucket(keys: np.ndarray) -> np.ndarray:
    """Map keys to embedding table rows using Fibonacci hashing."""
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> (64 - _TABLE_BITS)).astype(
        np.int32
    )


def _init_embeddings(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Initialize each embedding from a lower confidence bound on its toxic-to-clean log ratio.

    Only a few words in a toxic text account for its label. With random initialization, the network
    would overfit to rare words in the training texts before it found the predictive ones.
    """
    doc_freqs = np.zeros((len(words.vocabulary), 2), np.int64)
    for ids, label in zip(np.split(words.ids, words.offsets[1:-1]), is_toxic):
        doc_freqs[sorted_unique(ids), int(label)] += 1
    counts = np.zeros((2**_TABLE_BITS, 2), np.int64)
    for batch in batch_slices(len(doc_freqs), _WORD_BATCH_SIZE):
        _build_subword_index(words.vocabulary[batch]).add_to(
            counts, doc_freqs[batch], doc_freqs[batch]
        )
    clean, toxic = counts.T.astype(np.float32) + 0.5
    log_ratio = np.log(
        toxic / clean * (counts[:, 0].sum() + 1) / (counts[:, 1].sum() + 1)
    )
    table = np.zeros((2**_TABLE_BITS, _EMBEDDING_SIZE), np.float32)
    lower_bound = log_ratio - _STANDARD_ERRORS * np.sqrt(1 / toxic + 1 / clean)
    table[1:, 0] = _INITIAL_SCALE * np.maximum(lower_bound[1:], 0)
    return table


def _encode_windows(
    words: TokenizedTexts, windows: Windows
) -> tuple[_SubwordIndex, np.ndarray, np.ndarray]:
    """Return a subword index of the windows' words, each step's id in that index, and the mask."""
    ids, mask = windows.read(words.ids)
    unique_ids, local_ids = np.unique(ids, return_inverse=True)
    return _build_subword_index(words.vocabulary.take(unique_ids)), local_ids, mask


def _select_most_toxic_windows(
    weights: Weights, words: TokenizedTexts, windows: Windows
) -> Windows:
    subwords, local_ids, mask = _encode_windows(words, windows)
    logits, *_ = _forward(weights, subwords.vectors(weights["table"])[local_ids], mask)
    ranked = windows.select(np.argsort(-logits, kind="stable"))
    return ranked.select(np.unique(ranked.owners, return_index=True)[1])


def _forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
) -> tuple[np.ndarray, ...]:
    """Return each window's logit and the intermediate values needed for backpropagation."""
    states = GRU.forward(weights, inputs, mask, tape)
    attention = softmax(np.where(mask, weights["attention"] @ states, -np.inf), axis=0)
    word_logits = weights["output"] @ states
    pooled = (attention * word_logits).sum(axis=0)
    return pooled + weights["output_bias"], states, attention, word_logits - pooled


def _gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, is_toxic: np.ndarray
) -> tuple[Weights, np.ndarray]:
    tape: list = []
    logits, states, attention, centered_logits = _forward(weights, inputs, mask, tape)
    d_logits = (sigmoid(logits) - is_toxic) / len(logits)
    d_word_logits = (attention * d_logits)[:, None]
    d_attn_scores = d_word_logits * centered_logits[:, None]
    d_states = (
        weights["output"][:, None] * d_word_logits
        + weights["attention"][:, None] * d_attn_scores
    )
    gradients, d_inputs = GRU.backward(weights, tape, d_states)
    return (
        gradients
        | {
            "attention": (states * d_attn_scores).sum(axis=(0, 2)),
            "output": (states * d_word_logits).sum(axis=(0, 2)),
            "output_bias": d_logits.sum(keepdims=True),
        },
        d_inputs,
    )
