"""Find word pairs at edit distance 1 using dense, blockwise comparison.

Words are stored as the columns of two padded code point matrices, one forward and one reversed.
Two distinct words differ by one insertion, deletion or substitution if and only if the lengths of
their common prefix and common suffix sum to at least the length of the longer word minus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wiredesk.llm.kernels.arrays import (
    Windows,
    sliding_windows,
    enumerate_segments,
    batch_slices,
)

_MAX_BATCH_CELLS = 2**19


def find_single_edit_pairs(
    words: list[str], max_length: int, group_offsets: np.ndarray, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find the pairs in each group at edit distance 1 whose longer word has length ``max_length``.

    Yields batches of (left indices, right indices, common prefix lengths), where left < right.
    No word may be longer than ``max_length``. ``group_offsets`` are offsets into ``words``.
    """
    forward = _to_code_point_matrix(words, max_length)
    backward = _to_code_point_matrix([word[::-1] for word in words], max_length)
    indices = np.arange(len(words))
    for left_blocks, right_blocks in _iter_tile_batches(group_offsets, block_rows):
        (left, left_mask), (right, right_mask) = left_blocks.read(
            indices
        ), right_blocks.read(indices)
        prefix, suffix = (
            _common_prefix_lengths(matrix, left, right)
            for matrix in (forward, backward)
        )
        candidates = np.flatnonzero(prefix + suffix >= max_length - 1)
        row, column, tile = np.unravel_index(candidates, prefix.shape)
        left_idx = left[row, tile]
        right_idx = right[column, tile]
        is_valid = (left_idx < right_idx) & (
            left_mask[row, tile] * right_mask[column, tile] > 0
        )
        yield left_idx[is_valid], right_idx[is_valid], prefix.ravel()[
            candidates[is_valid]
        ]


def _to_code_point_matrix(words: list[str], max_length: int) -> np.ndarray:
    """Encode each word as a column of code points, shifted by one to reserve 0 for padding."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) + 1
    lengths = np.fromiter(map(len, words), np.uint32, len(words))
    matrix = np.zeros(
        (len(words), max_length), np.min_scalar_type(code_points.max(initial=0))
    )
    matrix[np.arange(max_length, dtype=np.uint32) < lengths[:, None]] = code_points
    return np.ascontiguousarray(matrix.T)


def _iter_tile_batches(
    group_offsets: np.ndarray, block_rows: int
) -> Iterator[tuple[Windows, Windows]]:
    """Pair each block with itself and later blocks in its group, batching tiles of similar size."""
    blocks = sliding_windows(group_offsets, block_rows, block_rows)
    group_ends = blocks.owners.searchsorted(blocks.owners, side="right")
    left, distance = enumerate_segments(group_ends - np.arange(len(group_ends)))
    tile_sizes = 2 ** np.ceil(np.log2(blocks.lengths[left])).astype(np.int64)
    has_pairs = (tile_sizes > 1) | (distance > 0)
    for tile_size in np.unique(tile_sizes[has_pairs]):
        bucket = np.flatnonzero(has_pairs & (tile_sizes == tile_size))
        for batch in batch_slices(
            len(bucket), max(1, _MAX_BATCH_CELLS // tile_size**2)
        ):
            tiles = bucket[batch]
            yield blocks.select(left[tiles]), blocks.select(
                left[tiles] + distance[tiles]
            )


def _common_prefix_lengths(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair, indexed by (left word, right word, tile).

    Small batches compare many rows at once, so very long words avoid one iteration per code point.
    """
    prefix_matches = np.ones((len(left), *right.shape), bool)
    lengths = np.zeros(prefix_matches.shape, np.min_scalar_type(2 * len(matrix)))
    for rows in batch_slices(
        len(matrix), max(1, _MAX_BATCH_CELLS // prefix_matches.size)
    ):
        equal = (
            matrix[rows].take(left, 1)[:, :, None]
            == matrix[rows].take(right, 1)[:, None]
        )
        equal[0] &= prefix_matches
        # Cumulative AND with doubling strides, since `accumulate` is slow along a short first axis.
        for power in range((len(equal) - 1).bit_length()):
            equal[2**power :] &= equal[: -(2**power)]
        lengths += equal.view(np.uint8).sum(axis=0, dtype=lengths.dtype)
        prefix_matches = equal[-1]
    return lengths
