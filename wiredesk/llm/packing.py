"""Split tokenized documents into pieces and pack the pieces into training sequences.

A sequence has three capacity limits: tokens, pieces and attention cost (the sum of squared piece
lengths). Pieces are assigned, longest first, to the open sequence that satisfies all three limits
and minimizes the weighted residual norm (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011). Pieces are hash-partitioned into shards of bounded size that are packed independently. Each
shard covers the full length distribution, so sharding costs about one extra sequence per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wiredesk.functions.columns import evaluate_once
from wiredesk.llm.frames import repartition_by_key, pack_row, unpack_row
from wiredesk.llm.kernels.arrays import release_memory, batch_slices_by_size
from wiredesk.llm.kernels.tokens import TOKEN_BYTES, Encoder
from wiredesk.llm.text import MEGABYTE, readable, limit_arrow_batch_size
from wiredesk.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and their weights in the residual norm.

    The attention limit defaults to the cost of a single piece that fills the sequence.
    """

    tokens: int = SEQUENCE_TOKENS
    pieces: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def limits(self) -> tuple[int, int, int]:
        """Token, piece and attention limits, in the same order as ``weights``."""
        return self.tokens, self.pieces, self.attention or self.tokens**2


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id``, and split it if over ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit integers). Other columns are ignored. A null or
    empty text produces only the EOS token.

    Args:
        tokenizer_file: path to a local ``tokenizers`` JSON file. Only needed on the driver.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for batch in batches:
            for chunk in batch_slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), 4 * MEGABYTE
            ):
                ids = tokenizer_bc.value["encoder"].encode(
                    batch["text"][chunk], eos_token_id
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": ids})
            release_memory()

    def split_ids(ids: Column) -> Column:
        last_byte = octet_length(ids) - 1
        offsets = sequence(lit(0), last_byte, lit(max_tokens * TOKEN_BYTES))
        return transform(
            offsets, lambda pos: substring(ids, pos + 1, max_tokens * TOKEN_BYTES)
        )

    texts = documents.select(col("doc_id").cast("long"), readable("text").alias("text"))
    pieces = texts.mapInArrow(encode, "doc_id long, ids binary").select(
        "doc_id",
        posexplode(evaluate_once(col("ids"), split_ids)).alias("piece", "token_ids"),
    )
    return pieces.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (octet_length("token_ids") / TOKEN_BYTES).cast("long").alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for rows of ``doc_id``, ``piece``, ``length``.

    Every row, including duplicates, is assigned exactly once, and pieces within a sequence are
    contiguous. Ties are broken by smaller ``doc_id`` and earlier sequence. A null length is treated
    as 0, and a piece that exceeds a capacity limit gets its own sequence. Other columns are
    preserved, and empty input produces empty output.
    """
    df = materialize(pieces).select(
        pack_row(), "doc_id", "piece", zeroifnull("length").alias("length")
    )
    n_shards = max(1, math.ceil(df.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bins, offsets = best_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = bins * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([df.schema["row"]]).add("sequence_id", "long").add("offset", "long")
    )
    piece_hash = xxhash64("doc_id", "piece", "length")
    sharded = df.withColumn("shard", pmod(piece_hash, lit(n_shards)))
    packed = (
        repartition_by_key(sharded, "shard", n_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return unpack_row(packed, "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, with piece ``doc_ids`` and ``lengths``."""
    members = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "members.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in input order and return each piece's bin index and offset."""
    limits = np.array(capacity.limits, np.float64)
    scale = np.array(capacity.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], axis=1
    )
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    n_bins = 0
    for i, demand in enumerate(demands):
        candidate_bins = np.flatnonzero(residuals[0, :n_bins] >= demand[0])
        remaining = residuals.take(candidate_bins, axis=1) - demand[:, None]
        norms = np.where(
            remaining.min(axis=0) >= 0, scale @ np.square(remaining), np.inf
        )
        best_bin = (
            candidate_bins[norms.argmin()] if np.isfinite(norms).any() else n_bins
        )
        n_bins = max(n_bins, best_bin + 1)
        bins[i], offsets[i] = best_bin, limits[0] - residuals[0, best_bin]
        residuals[:, best_bin] -= demand
    return bins, offsets
