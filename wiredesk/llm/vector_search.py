"""Exact top-k inner product search using branch and bound over a columnar layout.

Queries and candidates are hashed by id into blocks of bounded size, and each pair of blocks is one
unit of work, so duplicate vectors do not cause skew. Within a pair, scores are accumulated a few
dimensions at a time, and candidates whose residual norm is too small to reach the top k are pruned
(de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wiredesk.functions.columns import ColumnOrName
from wiredesk.llm.frames import repartition_by_key
from wiredesk.llm.kernels.arrays import enumerate_segments, batch_slices
from wiredesk.sources.scratch import materialize

# Squared norms below this keep every score and partial sum within a signed 64-bit integer. The
# rare vectors beyond it are scored with Python's arbitrary-precision integers.
_INT64_SAFE_BOUND = 2.0**62
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component as a double, exact at any magnitude."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 16_384,
    block_dimensions: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames must have ``vec_id`` and ``vector``, an integer-valued array of the same type
    and of any size; other columns are ignored. Ties go to the smaller id. If there are fewer than
    ``k`` candidates all are returned, so empty input yields no rows. Shorter vectors are
    zero-padded. Rows with a null id, vector or component, or a non-finite component, are dropped.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. The search fails
    only if a score in the result overflows a long.

    Args:
        exclude_self: do not match a query with the candidate that has the same id.
        block_rows: approximate number of queries, and of candidates, that a task holds at a time.
        block_dimensions: number of dimensions accumulated before each pruning step.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    query_blocks = max(1, math.ceil(queries.count() / block_rows))
    candidate_blocks = max(1, math.ceil(candidates.count() / block_rows))

    def group_by_cell(
        df: DataFrame, n_blocks: int, n_other_blocks: int, cell: Column
    ) -> GroupedData:
        replicated = df.select(
            "*",
            pmod(xxhash64("vec_id"), lit(n_blocks)).alias("own"),
            explode(sequence(lit(0).cast("long"), lit(n_other_blocks - 1))).alias(
                "partner"
            ),
        )
        keyed = replicated.select(cell.alias("cell"), "vec_id", "vector", "is_wide")
        return repartition_by_key(keyed, "cell", n_blocks * n_other_blocks).groupBy(
            "cell"
        )

    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return _search(cell_queries, cell_candidates, k, exclude_self, block_dimensions)

    block = col("own")
    other_block = col("partner")
    query_cells = group_by_cell(
        queries, query_blocks, candidate_blocks, block * candidate_blocks + other_block
    )
    candidate_cells = group_by_cell(
        candidates,
        candidate_blocks,
        query_blocks,
        other_block * candidate_blocks + block,
    )
    cell_hits = query_cells.cogroup(candidate_cells).applyInArrow(
        search_cell, "query_id long, vec_id long, score long, overflow long"
    )
    rank_order = desc("overflow"), desc("score"), "vec_id"
    rank = row_number().over(Window.partitionBy("query_id").orderBy(*rank_order))
    top_k = cell_hits.withColumn("rank", rank).where(col("rank") <= k)
    message = format_string(
        "the score of %d and %d does not fit a long", "query_id", "vec_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(raise_error(message))
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    sq_norm = aggregate(
        "vector", lit(0.0), lambda total, value: total + F.pow(value, 2)
    )
    return materialize(
        df.select(col("vec_id").cast("long"), "vector")
        .where(isnotnull("vec_id") & is_finite)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("is_wide", sq_norm >= _INT64_SAFE_BOUND)
    )


def _search(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    exclude_self: bool,
    block_dimensions: int,
) -> pa.Table:
    """Search one block pair. Scores are clamped to int64; ``overflow`` is the sign of any excess."""
    is_wide = pc.field("is_wide")
    search_k = k + exclude_self
    candidates = candidates.sort_by("vec_id")
    narrow, wide = (
        candidates.filter(predicate).sort_by("vec_id")
        for predicate in (~is_wide, is_wide)
    )
    hits = [
        *_search_int64(queries.filter(~is_wide), narrow, search_k, block_dimensions),
        *_search_bigint(queries.filter(~is_wide), wide, search_k),
        *_search_bigint(queries.filter(is_wide), candidates, search_k),
    ]
    results = []
    for query_id, vec_id, score in hits:
        if not (exclude_self and vec_id == query_id):
            clamped = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
            results.append(
                (query_id, vec_id, clamped, (score > clamped) - (score < clamped))
            )
    columns = np.array(results, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score", "overflow"])


def _search_int64(
    queries: pa.Table, candidates: pa.Table, k: int, block_dimensions: int
) -> Iterator[tuple[int, int, int]]:
    ids = candidates["vec_id"].to_numpy()
    matrix = _to_padded_matrix(queries, candidates).astype(np.int64)
    # Use the fastest dtype that represents all sums exactly.
    max_sq_norm = np.square(matrix).sum(axis=1).max(initial=0)
    matrix = matrix.astype(
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**53 else np.int64
    )
    columns = np.ascontiguousarray(matrix[len(queries) :].T)
    sq_norms = np.square(columns).sum(axis=0)
    for query_id, query in zip(queries["vec_id"].to_pylist(), matrix):
        indices, scores = _branch_and_bound(
            query, columns, sq_norms, k, block_dimensions
        )
        for hit in zip(ids[indices].tolist(), scores.astype(np.int64).tolist()):
            yield query_id, *hit


def _search_bigint(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[int, int, int]]:
    if len(queries) and len(candidates):
        ids = candidates["vec_id"].to_pylist()
        matrix = np.frompyfunc(int, 1, 1)(_to_padded_matrix(queries, candidates))
        for query_id, query in zip(queries["vec_id"].to_pylist(), matrix):
            scores = matrix[len(queries) :] @ query
            for index in np.argsort(-scores, kind="stable")[:k]:
                yield query_id, ids[index], scores[index]


def _to_padded_matrix(*tables: pa.Table) -> np.ndarray:
    """Stack the vectors of all tables as the rows of a zero-padded matrix."""
    vectors = pa.concat_tables(tables)["vector"]
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[enumerate_segments(lengths)] = values
    return matrix


def _branch_and_bound(
    query: np.ndarray,
    columns: np.ndarray,
    sq_norms: np.ndarray,
    k: int,
    block_dimensions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k candidate indices and scores. ``columns`` has one row per dimension."""
    dims_by_magnitude = np.argsort(-np.abs(query))
    active = np.arange(len(sq_norms))
    scores = np.zeros_like(sq_norms)
    lower_bound = -np.inf
    for block in batch_slices(len(query), block_dimensions):
        dims = dims_by_magnitude[block]
        remaining_dims = dims_by_magnitude[block.stop :]
        all_active = len(active) == columns.shape[1]
        values = columns[dims] if all_active else columns[np.ix_(dims, active)]
        scores = scores + query[dims] @ values
        sq_norms = sq_norms - np.einsum("dc,dc->c", values, values)
        if len(active) > k:
            # Fully scoring any k candidates gives a lower bound. The current top k give a tight one.
            current_top_k = active[np.argpartition(scores, -k)[-k:]]
            lower_bound = max(lower_bound, (query @ columns[:, current_top_k]).min())
            # Cauchy-Schwarz bound, with a small tolerance so that rounding cannot prune a tie.
            max_gain = np.sqrt(
                sq_norms * np.float64(query[remaining_dims] @ query[remaining_dims])
            ) * (1 + 1e-6)
            keep_mask = max_gain >= lower_bound - scores
            if 2 * np.count_nonzero(keep_mask) <= len(active):
                active = active[keep_mask]
                scores = scores[keep_mask]
                sq_norms = sq_norms[keep_mask]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return active[top_k], scores[top_k]
