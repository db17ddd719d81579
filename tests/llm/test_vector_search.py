"""Test branch-and-bound vector search against a brute-force reference."""

import math
import random
from operator import mul

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import read_rows, write_corpus
from wiredesk.llm.queries import nearest_vectors
from wiredesk.llm.vector_search import _branch_and_bound, top_inner_products


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "mine", "mine") for row in rows],
        "vec_id long, vector array<long>, own string, score string",
    )


def test_nearest_vectors_handles_invalid_embeddings_and_ties(spark, samples, tmp_path):
    valid_rows = read_rows(samples / "sf0.01", "embeddings")
    valid_rows += [{**valid_rows[0], "vec_id": vec_id} for vec_id in range(-60, -40)]
    outliers = {1001: [2.0**24], 1050: [-(2.0**24), 1], 1051: [0] * 64 + [2.0**100]}
    valid_rows += [
        {"vec_id": n, "embedding": vector}
        for n, vector in {1000: [0] * 64, **outliers}.items()
    ]
    invalid_vectors = [None, [None] * 64, [math.nan] * 64, [math.inf] * 64, [-math.inf]]
    invalid_rows = [
        {"vec_id": 2000 + 50 * n, "embedding": vector}
        for n, vector in enumerate(invalid_vectors)
    ]
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in valid_rows
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    result_df = nearest_vectors(
        spark, write_corpus(tmp_path, embeddings=invalid_rows + valid_rows)
    )
    assert_rows(result_df, brute_force_top_k(queries, vectors, 5))


@pytest.mark.parametrize("largest", [1, 2**20, 2**29])
def test_handles_multiple_blocks_ragged_vectors_and_duplicate_rows(spark, largest):
    rng = random.Random(largest)
    values = [-largest, 0, largest - 1, largest]
    vectors = {vec_id: rng.choices(values, k=rng.randrange(9)) for vec_id in range(200)}
    df = create_vectors_df(spark, [*vectors.items(), *vectors.items(), (None, [1])])
    result_df = top_inner_products(df, df, 7, block_rows=64, block_dimensions=3)
    assert_rows(result_df, brute_force_top_k(vectors, vectors, 7))


def test_large_terms_cancel_exactly_and_overflow_raises_only_in_top_k(spark):
    queries = {0: [2**62 + 1, -(2**62)]}
    candidates = {
        1: [2**62, 2**62],
        2: [2**62 - 1, 2**62 - 1],
        3: [1, 1],
        4: [-(2**62), 0],
    }
    queries_df = create_vectors_df(spark, queries.items())
    candidates_df = create_vectors_df(spark, candidates.items())
    assert_rows(
        top_inner_products(queries_df, candidates_df, 3),
        brute_force_top_k(queries, candidates, 3),
    )
    with pytest.raises(Exception, match="score of 0 and 4 does not fit"):
        top_inner_products(queries_df, candidates_df, 4).collect()


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {vec_id: [vec_id - 1, 2] for vec_id in range(count)}
    df = create_vectors_df(spark, vectors.items())
    assert_rows(
        top_inner_products(df, df, 5, block_rows=1),
        brute_force_top_k(vectors, vectors, 5),
    )


def test_pruning_skips_most_reads_of_later_dimensions():
    read_sizes = []

    class ReadCountingArray(np.ndarray):
        def __getitem__(self, index):
            values = np.asarray(self)[index]
            read_sizes.append(values.size)
            return values

    columns = np.floor(32 * np.random.default_rng(0).standard_normal((64, 20_000)))
    query = columns[:, 0]
    squared_norms = np.square(columns).sum(axis=0)
    indices, _ = _branch_and_bound(
        query, columns.view(ReadCountingArray), squared_norms, 5, 16
    )
    assert indices.tolist() == np.argsort(-query @ columns, kind="stable")[:5].tolist()
    assert sum(read_sizes) < 0.6 * columns.size
