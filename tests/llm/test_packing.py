"""Test sequence packing: round trips, capacity limits and packing efficiency."""

import math
import os
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64
from tokenizers import Tokenizer

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    create_documents_df,
)
from wiredesk.llm.kernels import tokens
from wiredesk.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from wiredesk.llm.queries import TOKENIZER_FILE, packed_pieces


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def lengths_by_sequence(rows):
    """Return the piece lengths of each sequence, asserting that offsets are contiguous from 0."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    return list(sequences.values())


def test_pieces_match_tokenizer_output_and_pack_near_optimally(
    spark, corpus_dir, documents
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for row in documents:
        token_ids = np.array(encode_token_ids(tokenizer, row["text"]), "<u4")
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            piece_stats = {
                "length": len(piece_tokens),
                "ids_crc32": zlib.crc32(piece_tokens),
            }
            expected.append({**row, "piece": piece, "start": start, **piece_stats})
    packed_df = packed_pieces(spark, corpus_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = list(map(sum, lengths_by_sequence(collect_rows(packed_df))))
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 2


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_assembled_sequences_contain_each_piece_exactly_once(spark, name):
    texts = [*EDGE_CASE_TEXTS[:-1], "twice over", "twice over"]
    ids = [None, *range(len(texts) - 3), 99, 99]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, texts, ids), tokenizer_path(name), 0, max_tokens=32
    )
    unpacked = []
    for row in collect_rows(
        assemble_sequences(
            pack_pieces(pieces_df, SequenceCapacity(32), shard_pieces=20)
        )
    ):
        parts = np.split(
            np.frombuffer(row["token_ids"], "<u4"), list(accumulate(row["lengths"]))
        )
        unpacked += [
            (doc_id, part.tolist()) for doc_id, part in zip(row["doc_ids"], parts)
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoded_docs = [
        (doc_id, encode_token_ids(tokenizer, text)) for doc_id, text in zip(ids, texts)
    ]
    expected = [
        (doc_id, token_ids[i : i + 32])
        for doc_id, token_ids in encoded_docs
        for i in range(0, len(token_ids), 32)
    ]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("cached_tokens", [10**6, 500])
def test_word_cache_does_not_change_token_ids(documents, monkeypatch, cached_tokens):
    monkeypatch.setattr(tokens, "_CACHED_TOKENS", cached_tokens)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = tokens.Encoder(tokenizer.to_str())
    for text in [row["text"] for row in documents[:20]] * 2:
        (encoded,) = encoder.encode(pa.array([text]), 0).to_pylist()
        assert np.frombuffer(encoded, "<u4").tolist() == encode_token_ids(
            tokenizer, text
        )


def test_enforces_token_piece_and_attention_limits_in_every_shard(spark):
    pieces_df = create_documents_df(spark, [""] * 900).withColumns(
        {"piece": lit(0), "length": pmod(xxhash64("doc_id"), lit(60)) + 1}
    )
    rows = collect_rows(
        pack_pieces(
            pieces_df,
            SequenceCapacity(tokens=100, pieces=4, attention=4000),
            shard_pieces=200,
        )
    )
    sequences = lengths_by_sequence(rows)
    assert sorted(row["doc_id"] for row in rows) == list(range(900))
    assert max(map(sum, sequences)) == 100
    assert max(map(len, sequences)) == 4
    assert (
        3900
        < max(sum(length**2 for length in lengths) for lengths in sequences)
        <= 4000
    )
    assert preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    ("weights", "last_bin"), [((1, 0, 0), 1), ((0, 1, 0), 2), ((0, 0, 1), 0)]
)
def test_best_fit_selects_bin_by_weighted_residual(weights, last_bin):
    lengths = np.array([80, 45, 45, 25, 25, 25, 5])
    bins, _ = best_fit(lengths, SequenceCapacity(tokens=100, pieces=8, weights=weights))
    assert bins.tolist() == [0, 1, 1, 2, 2, 2, last_bin]


def test_oversized_piece_gets_its_own_bin():
    bins, offsets = best_fit(np.array([150, 60, 40, 0]), SequenceCapacity(tokens=100))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 60, 100])


def test_best_fit_matches_brute_force_bin_selection():
    capacity = SequenceCapacity(
        tokens=64, pieces=4, attention=2048, weights=(1.0, 0.5, 2.0)
    )
    lengths, bins, expected = np.random.default_rng(0).integers(1, 45, 400), [], []

    def compute_residuals(piece_lengths):
        used = (
            sum(piece_lengths),
            len(piece_lengths),
            sum(length**2 for length in piece_lengths),
        )
        return [1 - amount / limit for amount, limit in zip(used, capacity.limits)]

    for length in lengths.tolist():
        residuals = {
            bin_id: compute_residuals([*piece_lengths, length])
            for bin_id, piece_lengths in enumerate(bins)
        }
        feasible_bins = [
            bin_id for bin_id, residual in residuals.items() if min(residual) >= 0
        ]
        norms = [
            (np.dot(capacity.weights, np.square(residuals[bin_id])), bin_id)
            for bin_id in feasible_bins
        ]
        _, best_bin = min(norms, default=(0, len(bins)))
        bins += [[]] * (best_bin == len(bins))
        expected.append((best_bin, sum(bins[best_bin])))
        bins[best_bin].append(length)
    assert list(zip(*best_fit(lengths, capacity))) == expected
