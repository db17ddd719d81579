"""Tests for graph algorithms and pair counting on cases that the sample tables do not cover."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.compare import assert_rows, collect_rows
from wiredesk.operators.graphs import connected_components, page_rank
from wiredesk.reports.syndication import feed_overlap


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(1999, leaf) for leaf in range(1000, 1500)]
    random_edges = [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]
    edges = chain_edges + star_edges + random_edges

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        {"node": n, "root": min(ids)} for n, ids in components.items() if n != min(ids)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_page_rank_with_a_cycle_and_dangling_nodes(spark):
    weights = {"a": {"b": 3, "c": 1}, "b": {"a": 1}, "c": {}, "d": {}}
    scores = dict.fromkeys(weights, 0.25)
    for _ in range(6):
        contributions = Counter()
        for node, out_edges in weights.items():
            targets = out_edges or dict.fromkeys(weights, 1)
            for target, weight in targets.items():
                contributions[target] += scores[node] * weight / sum(targets.values())
        scores = {node: 0.15 / 4 + 0.85 * contributions[node] for node in weights}

    edges = [
        (node, *edge)
        for node, out_edges in weights.items()
        for edge in out_edges.items()
    ]
    ranks_df = page_rank(
        spark.createDataFrame([(node,) for node in weights], "node string"),
        spark.createDataFrame(edges, "source string, target string, weight int"),
        iterations=6,
    )
    assert {
        row["node"]: row["score"] for row in collect_rows(ranks_df)
    } == pytest.approx(scores, abs=1e-12)


def test_feed_overlap_is_exact_when_story_spans_multiple_blocks(spark):
    rng = random.Random(5)
    feeds = [f"feed{index}" for index in range(30)]
    feed_groups = [rng.sample(feeds, size) for size in (30, 17, 4, 2, 1)] * 2
    arrivals = [
        (f"story{n}", feed) for n, group in enumerate(feed_groups) for feed in group
    ]
    stories_df = spark.createDataFrame(
        [(index, *row) for index, row in enumerate(arrivals + arrivals[::-1])],
        "arrival_id bigint, content_key string, pub_key string",
    )
    ordered_pair_counts = Counter(
        pair for group in feed_groups for pair in combinations(group, 2)
    )
    expected = [
        {
            "feed_a": a,
            "feed_b": b,
            "shared_stories": ordered_pair_counts[a, b] + ordered_pair_counts[b, a],
            "a_first": ordered_pair_counts[a, b],
        }
        for a, b in combinations(sorted(feeds), 2)
    ]
    assert_rows(feed_overlap(stories_df, block_size=4).drop("jaccard"), expected)
