"""Utilities for ragged data in flat arrays: tokenized texts, sliding windows and groups of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class Windows(NamedTuple):
    """Windows over a flat array, each with a segment index, start offset and length."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def select(self, indexer: slice | np.ndarray) -> Windows:
        """Return the windows selected by ``indexer``."""
        return Windows(
            self.owners[indexer], self.starts[indexer], self.lengths[indexer]
        )

    def read(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return padded values indexed by (step, window), and a mask that is 0 for padding."""
        steps = np.arange(self.lengths.max())[:, None]
        padded = values.take(self.starts + steps, axis=0, mode="clip")
        return padded, (steps < self.lengths).astype(np.float32)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([strings]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sliding_windows(offsets: np.ndarray, size: int, stride: int) -> Windows:
    """Build windows of up to ``size`` elements, ``stride`` apart, through each segment's end."""
    lengths = np.diff(offsets)
    window_counts = (lengths > 0) - (-np.maximum(lengths - size, 0) // stride)
    segment_ids, positions = enumerate_segments(window_counts)
    starts = offsets[segment_ids] + positions * stride
    return Windows(
        segment_ids, starts, np.minimum(size, offsets[segment_ids + 1] - starts)
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted unique values. ``np.unique`` uses hashing and is several times slower."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def batch_slices(count: int, size: int) -> list[slice]:
    """Split ``count`` elements into consecutive slices of up to ``size`` elements."""
    return [slice(start, start + size) for start in range(0, count, size)]


def batch_slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total less than ``limit``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows sorted by ``key`` so no group is split, yielding batches with group slices."""
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        keys = rows[key].to_numpy()
        group_starts = [0, *(1 + np.flatnonzero(keys[1:] != keys[:-1])).tolist()]
        pending_rows = rows[group_starts[-1] :]
        if group_starts[-1]:
            yield rows[: group_starts[-1]], [
                slice(*bounds) for bounds in pairwise(group_starts)
            ]
    if pending_rows:
        yield pending_rows, [slice(0, len(pending_rows))]


def release_memory() -> None:
    """Release unused memory held by Arrow's pool to reduce peak memory usage."""
    pa.default_memory_pool().release_unused()
