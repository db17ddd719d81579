"""Graph algorithms as repeated aggregations and joins. None gathers a node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    first,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from wiredesk.operators.joins import lookup_join
from wiredesk.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node but the roots.

    ``edges`` has two columns of nodes. Large-star and small-star steps alternate until the graph
    is a forest of stars (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    which takes a number of iterations logarithmic in the length of the longest chain.
    """
    links = materialize(_orient_edges(edges))
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "root")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank ``score`` to ``nodes``, after a fixed number of iterations.

    In each iteration all nodes get the same part of the score that no edge carries. Measuring that
    part would take an action every time. But the method is linear, so this follows one unit from
    every node along the edges instead, and weighs the even parts in at the end.

    Args:
        nodes: one row per ``node``.
        edges: ``source``, ``target`` and ``weight``. A node without edges gives to all evenly.
    """
    arrivals = _propagate_unit_scores(nodes.select("node"), edges, iterations, damping)
    by_iteration = [col("arrived")[steps] for steps in range(iterations + 1)]
    node_count, *underway = arrivals.agg(*map(F.sum, by_iteration)).first()
    if node_count is None:
        return nodes.withColumn("score", lit(0.0))

    # An iteration's even part is what makes the scores add up to 1, given the earlier ones.
    even_parts: list[float] = []
    for _ in by_iteration:
        carried = sum(
            part * units for part, units in zip(reversed(even_parts), underway)
        )
        even_parts.append((1 - carried) / node_count)
    score = sum(
        part * arrived for part, arrived in zip(reversed(even_parts), by_iteration)
    )
    return nodes.join(arrivals.select("node", score.alias("score")), "node")


def _propagate_unit_scores(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Per node, how much ``arrived`` after 0, 1, ... steps when each node sends out one unit."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = lookup_join(edges, totals, ["source"]).select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("total")).alias("share"),
    )
    # An edge without a share, from each node to itself, takes the node's history along.
    stays = nodes.withColumn("target", col("node"))
    moves = materialize(shares.unionByName(stays, allowMissingColumns=True))
    history = first(when(isnull("share"), col("arrived")), ignorenulls=True)
    inflow = F.sum(coalesce("share", lit(0.0)) * element_at("arrived", -1))
    extended = array_append(history, inflow).alias("arrived")

    arrivals = nodes.withColumn("arrived", array(lit(1.0)))
    for done in range(1, iterations + 1):
        sent = lookup_join(moves, arrivals, ["node"], "inner")
        arrivals = sent.groupBy(col("target").alias("node")).agg(extended)
        if done % _ITERATIONS_PER_PLAN == 0 or done == iterations:
            arrivals = materialize(arrivals)
    return arrivals


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, from the greater ``node`` to the lesser ``other``."""
    ends = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    )
    return ends.where(col("node") != col("other")).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hand every node's greater neighbours on to its least one."""
    onward = lookup_join(
        links, _min_neighbours(links).toDF("other", "least"), ["other"]
    )
    return onward.select("node", coalesce("least", "other").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Attach every node and its lesser neighbours to the least of them."""
    beside = lookup_join(links, _min_neighbours(links), ["node"])
    moved = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _orient_edges(beside.select(moved.alias("moved"), "least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Whether each node that has a lesser neighbour has no other neighbour."""
    ends = links.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = ends.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.where((col("side") == 0) & (col("degree") > 1)).isEmpty()
