"""Word shingling, MinHash tokens, and pairwise Jaccard comparison within small groups of sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiredesk.llm.kernels.arrays import (
    sliding_windows,
    hash_strings,
    lengths_to_offsets,
    mix64,
    batch_slices_by_size,
    sorted_unique,
    split_words,
)

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sized so that a batch stays in a core's cache while all hash functions are applied to it.
_SHINGLE_BATCH_SIZE = 48_000
_TEXT_BATCH_BYTES = 1_000_000


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    batches = batch_slices_by_size(
        pc.binary_length(texts).to_numpy(), _TEXT_BATCH_BYTES
    )
    return [
        hashes
        for batch in batches
        for hashes in _shingle_batch(texts[batch], shingle_size)
    ]


def _shingle_batch(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    windows = sliding_windows(words.offsets, shingle_size, 1)
    hashes = np.zeros(len(windows.starts), np.uint64)
    for pos in range(shingle_size):
        hashes *= _WORD_MULTIPLIER
        hashes += word_hashes.take(windows.starts + pos, mode="clip") * (
            pos < windows.lengths
        )
    hashes = mix64(hashes)
    bounds = windows.owners.searchsorted(np.arange(len(texts) + 1))
    return [sorted_unique(hashes[start:end]) for start, end in pairwise(bounds)]


def compute_minhash_tokens(
    sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return a 64-bit MinHash token for each set (row) and hash function (column)."""
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=num_hashes, dtype=np.uint32)
        | 1
    )
    sizes = np.array([len(shingles) for shingles in sets])
    nonempty_rows = np.flatnonzero(sizes)
    signatures = np.zeros((len(sets), num_hashes), np.uint64)
    for batch in batch_slices_by_size(sizes[nonempty_rows], _SHINGLE_BATCH_SIZE):
        rows = nonempty_rows[batch]
        shingles = np.concatenate([sets[row] for row in rows]).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes[rows])[:-1]
        min_hashes = [
            np.minimum.reduceat(shingles * factor, starts) for factor in multipliers
        ]
        signatures[rows] = np.transpose(min_hashes)
    return mix64(signatures | np.arange(num_hashes, dtype=np.uint64) << 32)


def cluster_candidates(
    sketches: np.ndarray,
    sizes: np.ndarray,
    components: np.ndarray,
    threshold_pct: int,
    min_matches: int,
) -> np.ndarray:
    """Assign cluster labels so that potentially similar sets from different components share one.

    A pair is pruned if its sizes rule out a Jaccard similarity of ``threshold_pct`` percent, or if
    fewer than ``min_matches`` of its sketch bytes match.
    """
    labels = np.arange(len(sizes))
    for row, size in enumerate(sizes[1:], 1):
        is_unconnected = (components[:row] != components[row]) & (
            labels[:row] != labels[row]
        )
        is_size_compatible = (100 * sizes[:row] >= threshold_pct * size) & (
            100 * size >= threshold_pct * sizes[:row]
        )
        candidates = np.flatnonzero(is_unconnected & is_size_compatible)
        matches = candidates[
            (sketches[candidates] == sketches[row]).sum(axis=1) >= min_matches
        ]
        should_merge = np.bincount(labels[matches], minlength=len(labels)) > 0
        labels[should_merge[labels]] = labels[row]
    return labels


def find_spanning_edges(
    sets: list[np.ndarray], components: np.ndarray, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return edges linking each component to the smallest component id it is connected to.

    Two sets are connected if their Jaccard similarity is at least ``threshold_pct`` percent. Every
    pair that is not yet connected is compared exactly, using bitmaps of the shingles that occur
    more than once. The result has fewer edges than there are sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    all_shingles = np.sort(np.concatenate(sets))
    shared_shingles = sorted_unique(
        all_shingles[1:][all_shingles[1:] == all_shingles[:-1]]
    )
    bitmaps = np.stack([_bitmap(shingles, shared_shingles) for shingles in sets])

    roots = components.copy()
    for row in range(1, len(sets)):
        candidates = np.flatnonzero(roots[:row] != roots[row])
        intersection = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        union = np.maximum(sizes[candidates] + sizes[row] - intersection, 1)
        matches = candidates[100 * intersection >= threshold_pct * union]
        for component in sorted_unique(roots[matches]):
            min_root, max_root = sorted([component, roots[row]])
            roots[roots == max_root] = min_root
    return sorted({(src, dst) for src, dst in zip(components, roots) if src != dst})


def _bitmap(shingles: np.ndarray, universe: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(universe) + -len(universe) % 64, bool)
    positions = universe.searchsorted(shingles)
    bits[positions[positions < universe.searchsorted(shingles, side="right")]] = True
    return np.packbits(bits).view(np.uint64)
