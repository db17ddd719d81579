"""Batch encoding of texts to token ids, with a cache to avoid tokenizing repeated words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wiredesk.llm.kernels.arrays import (
    hash_strings,
    lengths_to_offsets,
    batch_slices,
    split_words,
)

TOKEN_BYTES = 4
_CACHED_TOKENS = 12_000_000
_ENCODE_BATCH_SIZE = 2048
_ID_LIST_TYPE = pa.list_(pa.uint32())
# Used to detect whether a word's token ids depend on whitespace or on neighboring words.
_PROBE_TEXT = " It's 12,5 %\tof the\n\nCafé's\r\nsales. A  word\x0b\x0cword "


class Encoder:
    """A tokenizer with a bounded word cache. Context-sensitive tokenizers encode whole texts."""

    def __init__(self, definition: str) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_tokens, word_tokens = (
            self._tokenize(pa.array(parts))
            for parts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._is_word_by_word = text_tokens.flatten().equals(word_tokens.flatten())
        self._forget()

    def encode(self, texts: pa.Array, eos_token_id: int) -> pa.Array:
        """Encode each text as its token ids plus EOS, packed as little-endian 32-bit integers."""
        if self._is_word_by_word:
            words = split_words(texts)
            id_lists = self._look_up(words.vocabulary).take(words.ids)
            bounds = words.offsets
        else:
            id_lists = self._tokenize(texts)
            bounds = np.arange(len(texts) + 1)
        offsets = id_lists.offsets.to_numpy()[bounds]
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], eos_token_id)
        byte_offsets = lengths_to_offsets((np.diff(offsets) + 1) * TOKEN_BYTES)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(ids.astype("<u4", copy=False)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, tokenizing and storing cache misses.

        The cache is indexed by sorted hashes. Hits are compared by value to rule out collisions.
        """
        if len(self._ids.values) > _CACHED_TOKENS:
            self._forget()
        hashes = hash_strings(vocabulary)
        order = np.argsort(hashes)
        positions = np.empty(len(order), np.int64)
        positions[order] = self._hashes.searchsorted(hashes[order])
        rows = self._rows[positions]
        is_cached = pc.equal(self._words.take(rows), vocabulary).to_numpy(
            zero_copy_only=False
        )
        misses = order[~is_cached[order]]
        rows[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses).cast(self._words.type)
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        return self._ids.take(rows)

    def _forget(self) -> None:
        """Reset the cache to an empty-word sentinel whose maximum hash keeps searches in bounds."""
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._words, self._ids = pa.array([""]), pa.array([[]], _ID_LIST_TYPE)

    def _tokenize(self, strings: pa.Array) -> pa.ListArray:
        id_lists = [pa.array([], _ID_LIST_TYPE)]
        for batch in batch_slices(len(strings), _ENCODE_BATCH_SIZE):
            batch_strings = strings[batch].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch_strings, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_lists)
