"""Near-duplicate detection using a chosen-path similarity join on MinHash tokens.

Each tree node splits its documents on randomly selected MinHash tokens until the nodes are small
enough for pairwise comparison. Multiple independent trees are used to reach the target recall
(Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018). Candidate pairs
are prefiltered using sketches, and every edge is verified against the full shingle sets.

Only connected components are needed, which keeps large clusters cheap. Identical sets are
deduplicated first. A probing pass over a few nodes per document connects most of a cluster in
linear time, and pairs that are already connected are skipped. No step enumerates all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from wiredesk.llm.frames import pack_row, unpack_row
from wiredesk.llm.kernels import shingles
from wiredesk.llm.kernels.arrays import rebatch_by_key, mix64
from wiredesk.llm.text import map_texts, readable
from wiredesk.operators.graphs import connected_components
from wiredesk.operators.joins import (
    bloom_left_join,
    first_per_key,
    lookup_join,
    bloom_inner_join,
    union_all,
)
from wiredesk.sources.scratch import materialize

SKETCH_TOKENS = 256
_TOKENS_PER_BRANCH = 2
_PROBED_NODES = 3
# Fixed per-document overhead, in shingles, added when sizing blocks.
_DOCUMENT_OVERHEAD = 512
# Maximum false-negative rate of the sketch prefilter for a pair exactly at the threshold.
_SKETCH_ERROR = 1e-6


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and tree parameters for near-duplicate detection.

    Args:
        percent: minimum Jaccard similarity, in percent, for two shingle sets to match.
        shingle_words: number of words per shingle.
        recall: probability of finding a pair exactly at the threshold even if all of its nodes are
            split ``max_depth`` times. Most pairs share a small node at the first level and have a
            much lower false-negative rate.
        leaf_size: maximum number of members outside a node's largest component before it is split.
        block_shingles: approximate block size in shingles. A task holds two blocks at a time.
        max_depth: depth at which nodes are compared exhaustively, in tiles, regardless of size.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 1024
    block_shingles: int = 2**20
    max_depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.recall < 1:
            raise ValueError(
                "percent must be within 1 to 100, and recall between 0 and 1"
            )

    @property
    def fan_out(self) -> int:
        """Number of branches per node, chosen so that a similar pair shares one on average."""
        return math.ceil((100 / self.percent) ** _TOKENS_PER_BRANCH)

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        agreement = np.linspace(0, 1, SKETCH_TOKENS + 1)
        survival, pmf = np.ones_like(agreement), self._chances_of_equal_tokens()
        for _ in range(self.max_depth):
            survival = (
                1 - (1 - survival * agreement**_TOKENS_PER_BRANCH) ** self.fan_out
            )
        return next(n for n in count(1) if pmf @ (1 - survival) ** n <= 1 - self.recall)

    @property
    def min_equal_tokens(self) -> int:
        """Minimum number of matching sketch tokens for a pair to be a candidate."""
        return int(self._chances_of_equal_tokens().cumsum().searchsorted(_SKETCH_ERROR))

    def _chances_of_equal_tokens(self) -> np.ndarray:
        p, n = self.percent / 100, SKETCH_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def near_duplicate_components(
    documents: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``, ``text`` row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. Rows with no words or a null id are never matched and are kept. Duplicate rows
    get the same result, other columns are ignored, and empty input produces empty output.
    """
    sketches = materialize(_compute_sketches(documents, config))
    is_eligible = isnotnull("doc_id") & (col("n_shingles") > 0)
    distinct_sets = materialize(
        first_per_key(sketches.where(is_eligible), ["digest"], ["doc_id"])
    )
    components = _Forest(
        distinct_sets, documents.select("doc_id", "text"), config
    ).components()
    component_by_digest = distinct_sets.join(components, "doc_id", "left").select(
        "digest", coalesce("component", "doc_id").alias("component")
    )
    component_id = when(is_eligible, col("component")).otherwise(col("doc_id"))
    return lookup_join(sketches, component_by_digest, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_components``, preserving all columns.

    Args:
        earlier: ``doc_id`` and ``text`` of the previous versions of edited documents. A document
            can match on either its current or its previous text.
    """
    texts = union_all(df.select("doc_id", "text") for df in (documents, earlier) if df)
    components = near_duplicate_components(texts, config)
    duplicates = materialize(components.where("NOT kept").select("doc_id", "kept"))
    joined = bloom_left_join(
        documents.select("doc_id", pack_row()), duplicates, "doc_id"
    )
    return unpack_row(joined.where(isnull("kept")))


def _compute_sketches(documents: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compute each row's shingle count, set ``digest``, ``sketch`` and first-level ``nodes``.

    Root nodes contain every document, so they are split here using the full tokens. The sketch
    stores one byte per token, which is enough to distinguish the members of a node.
    """
    shape = (config.trees * config.fan_out, _TOKENS_PER_BRANCH)
    token_indices = np.random.default_rng(config.seed).integers(
        SKETCH_TOKENS, size=shape
    )

    def sketch_batch(texts: pa.Array) -> list[tuple]:
        sets = shingles.shingle_sets(texts, config.shingle_words)
        tokens = shingles.compute_minhash_tokens(sets, SKETCH_TOKENS, config.seed)
        nodes = tokens[:, token_indices].sum(axis=2).view(np.int64) + np.arange(
            len(token_indices)
        )
        return [
            (
                len(shingle_set),
                xxhash.xxh3_128_digest(shingle_set),
                sketch.tobytes(),
                node_ids,
            )
            for shingle_set, sketch, node_ids in zip(
                sets, tokens.astype(np.uint8), nodes.tolist()
            )
        ]

    ddl = "struct<n_shingles: bigint, digest: binary, sketch: binary, nodes: array<bigint>>"
    sketches = documents.select(
        "doc_id", map_texts(sketch_batch, ddl, "text").alias("sketched")
    )
    return sketches.select(col("doc_id").cast("long"), "sketched.*")


@dataclass(frozen=True)
class _Forest:
    """Chosen-path trees over distinct shingle sets, stored as (``node``, ``doc_id``) rows."""

    sets: DataFrame
    texts: DataFrame
    paths: ChosenPathConfig

    def components(self) -> DataFrame:
        """Return ``doc_id`` and ``component`` for each set connected to one with a smaller id."""
        members = self._shared_first_nodes()
        initial_components = connected_components(
            self._links(self._scouting_tiles(members))
        )
        initial_components = initial_components.toDF("doc_id", "component")
        frontier = members.join(initial_components, "doc_id", "left").select(
            "node",
            "doc_id",
            "weight",
            coalesce("component", "doc_id").alias("component"),
        )
        edges = self._links(union_all(self._tiles_of_leaves(frontier)))
        return connected_components(initial_components.union(edges)).toDF(
            "doc_id", "component"
        )

    def _shared_first_nodes(self) -> DataFrame:
        weight = (col("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight")
        members = self.sets.select(explode("nodes").alias("node"), "doc_id", weight)
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.sum("weight").alias("node_weight")
        )
        return materialize(
            lookup_join(members, nodes.where(col("size") > 1), ["node"], "inner")
        )

    def _scouting_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each document to one block in each of its first few nodes with over two members.

        Similar documents share their first nodes. Each node is hash-partitioned differently, so
        edges found within one node's blocks connect the blocks of another.
        """
        n_blocks = ceil(col("node_weight") / self.paths.block_shingles)
        block_key = struct("node", pmod(xxhash64("node", "doc_id"), n_blocks))
        probed_blocks = F.slice(sort_array(collect_list(block_key)), 1, _PROBED_NODES)
        return (
            members.where(col("size") > 2)
            .groupBy("doc_id")
            .agg(explode(probed_blocks).alias("place"))
            .select(
                xxhash64("place").alias("tile"),
                "doc_id",
                col("doc_id").alias("component"),
            )
        )

    def _tiles_of_leaves(self, frontier: DataFrame) -> Iterator[DataFrame]:
        """Expand all trees breadth-first, yielding leaf tiles until no node needs splitting."""
        is_leaf = col("outsiders") <= self.paths.leaf_size
        for depth in count(1):
            members = materialize(_filter_multi_component_nodes(frontier))
            if depth == self.paths.max_depth or members.where(~is_leaf).isEmpty():
                yield _build_tiles(members, self.paths.block_shingles)
                return
            yield _build_tiles(members.where(is_leaf), self.paths.block_shingles)
            frontier = materialize(self._branch(members.where(~is_leaf)))

    def _branch(self, members: DataFrame) -> DataFrame:
        def hash_child(branch: int) -> Column:
            hashes = (
                xxhash64("node", lit([branch, n])) for n in range(_TOKENS_PER_BRANCH)
            )
            indices = (pmod(h, lit(SKETCH_TOKENS)).cast("int") for h in hashes)
            tokens = (substring("sketch", index + 1, 1) for index in indices)
            return xxhash64("node", lit(branch), *tokens)

        children = explode(array(*map(hash_child, range(self.paths.fan_out)))).alias(
            "node"
        )
        return self._with_sketches(members).select(
            children, "doc_id", "weight", "component"
        )

    def _with_sketches(self, df: DataFrame) -> DataFrame:
        return bloom_inner_join(
            df, self.sets.select("doc_id", "n_shingles", "sketch"), "doc_id"
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges connecting the components of all similar members of each tile."""
        threshold_pct = self.paths.percent
        min_matches = self.paths.min_equal_tokens
        shingle_words = self.paths.shingle_words

        def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _prefilter_tiles(batches, threshold_pct, min_matches)

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _verify_candidates(batches, threshold_pct, shingle_words)

        sketches = _partition_by_tile(
            self._with_sketches(materialize(tiles.distinct()))
        )
        candidates = sketches.mapInArrow(
            prefilter, "tile long, doc_id long, component long"
        )
        texts = bloom_inner_join(
            materialize(candidates.distinct()), self.texts, "doc_id"
        )
        texts = _partition_by_tile(texts.withColumn("text", readable("text")))
        return texts.mapInArrow(verify, "component long, other long")


def _filter_multi_component_nodes(members: DataFrame) -> DataFrame:
    """Return the members of nodes that span multiple components, with per-node statistics."""
    component_stats = members.groupBy("node", "component").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        bit_xor(xxhash64("doc_id")).alias("line_up"),
    )
    node_stats = component_stats.groupBy("node").agg(
        max_by("component", struct("size", "component")).alias("largest"),
        max_by("weight", struct("size", "component")).alias("inner_weight"),
        F.sum("weight").alias("node_weight"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        bit_xor("line_up").alias("line_up"),
    )
    return lookup_join(
        members, node_stats.where(col("outsiders") > 0), ["node"], "inner"
    )


def _build_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Split leaves into blocks and pair them, skipping pairs within the largest component.

    Tile ids derive from the leaf's membership hash (``line_up``), so a leaf that appears in
    multiple trees is compared only once.
    """
    n_inner = ceil(col("inner_weight") / block_weight)
    n_outer = ceil((col("node_weight") - col("inner_weight")) / block_weight)
    in_largest = col("component") == col("largest")
    id_hash = xxhash64("doc_id")
    block = when(in_largest, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    partners = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired = members.withColumn("partner", explode(array_remove(partners, block)))
    tile = xxhash64("line_up", least(block, "partner"), greatest(block, "partner"))
    return paired.select(tile.alias("tile"), "doc_id", "component")


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], threshold_pct: int, min_matches: int
) -> Iterator[pa.RecordBatch]:
    """Split tiles into candidate clusters by sketch similarity, keyed by membership hash."""
    for batch, tiles in rebatch_by_key(batches, "tile"):
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
        sketches = sketches.reshape(-1, SKETCH_TOKENS)
        sizes = batch["n_shingles"].to_numpy()
        components = batch["component"].to_numpy()
        cluster_ids = np.empty(len(batch), np.int64)
        for tile in tiles:
            cluster_ids[tile] = tile.start + shingles.cluster_candidates(
                sketches[tile],
                sizes[tile],
                components[tile],
                threshold_pct,
                min_matches,
            )
        tile_hashes = np.zeros(len(batch), np.uint64)
        np.add.at(
            tile_hashes,
            cluster_ids,
            mix64(~batch["doc_id"].to_numpy().view(np.uint64)) | 1,
        )
        members = batch.select(["doc_id", "component"])
        tiled = members.add_column(
            0, "tile", pa.array(tile_hashes[cluster_ids].view(np.int64))
        )
        yield tiled.filter(np.bincount(cluster_ids)[cluster_ids] > 1)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold_pct: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in rebatch_by_key(batches, "tile"):
        edges = []
        texts = batch["text"]
        components = batch["component"].to_numpy()
        for tile in tiles:
            sets = shingles.shingle_sets(texts[tile], shingle_words)
            edges += shingles.find_spanning_edges(sets, components[tile], threshold_pct)
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(list(endpoints), names=["component", "other"])
