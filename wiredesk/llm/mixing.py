"""Corpus mixing to hierarchical target weights, for example by domain, language and source.

A token budget is allocated top-down. Each node splits its budget among its children by weight, and
a child's shortfall is redistributed to its siblings. A shortfall only affects the level above when
a whole subtree lacks capacity. Each leaf then samples its documents in seeded, randomly ordered
epochs until its budget is met.

Only built-in functions are used. To avoid sorting a whole leaf, its n documents are bucketed into
sqrt(n) blocks by sampling key range, and only the block containing the budget cutoff is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    element_at,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    sqrt,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from wiredesk.functions.columns import ColumnOrName, as_column
from wiredesk.llm.frames import pack_row, unpack_row
from wiredesk.llm.text import count_words
from wiredesk.operators.joins import lookup_join
from wiredesk.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree, with node weights relative to their siblings.

    Each key of ``weights`` is either a value of ``column`` or a full path such as ``"books/de"``,
    which takes precedence for that node. Unlisted values and nulls get the ``default`` weight.
    """

    column: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by the array column ``path``."""
        entries = (
            lit(item)
            for name, weight in self.weights.items()
            for item in (name, weight)
        )
        weight_map = create_map(*entries).cast("map<string, double>")
        keys = (array_join(path, "/", ""), element_at(path, -1))
        return coalesce(
            *(try_element_at(weight_map, key) for key in keys), lit(self.default)
        )


def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    token_count_col: ColumnOrName | None = None,
) -> DataFrame:
    """Sample ``documents`` to the target mixture, returning a row per sampled document and epoch.

    Keeps all input columns, and adds or replaces ``leaf`` (the path in the tree), ``n_tokens`` and
    ``epoch`` (zero-based). Documents are never split, so a leaf may exceed its budget by less than
    one document; rows that share a ``doc_id`` are sampled together. Documents without tokens and
    subtrees with weight 0 are excluded. If the corpus cannot meet the budget, every leaf is sampled
    up to ``max_epochs``, so empty input produces empty output.

    Args:
        budget: the target total token count. Defaults to ``share`` of the tokens in the corpus.
        max_epochs: the maximum number of passes over a leaf. Epochs have independent random orders.
        token_count_col: each document's token count. Defaults to the word count of its ``text``.
    """
    n_tokens = (
        count_words("text")
        if token_count_col is None
        else as_column(token_count_col).cast("long")
    )
    packed_rows = documents.select(
        pack_row(),
        "doc_id",
        array(*(as_column(level.column).cast("string") for level in levels)).alias(
            "leaf"
        ),
        n_tokens.alias("n_tokens"),
    )
    doc_sizes = materialize(packed_rows.drop("row")).where(col("n_tokens") > 0)
    leaves = materialize(
        doc_sizes.groupBy("leaf").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("members")
        )
    )
    if budget is None:
        budget = round(share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    plan = _plan_epochs(
        doc_sizes, allocate_budgets(leaves, levels, budget, max_epochs), seed
    )

    is_in_partial_epoch = coalesce(_sampling_key(seed) <= col("last_draw"), lit(False))
    n_epochs = col("whole_epochs") + is_in_partial_epoch.cast("int")
    epochs = when(
        (col("n_tokens") > 0) & (n_epochs > 0), sequence(lit(0), n_epochs - 1)
    )
    sampled_rows = lookup_join(packed_rows, plan, ["leaf"]).withColumn(
        "epoch", explode(epochs)
    )
    return unpack_row(sampled_rows, "leaf", "n_tokens", "epoch")


def allocate_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Allocate a ``budget`` to each ``leaf`` given its token ``supply``. Budgets sum exactly."""
    paths = [F.slice("leaf", 1, depth + 1) for depth in range(len(levels))]
    for level, path in zip(levels, paths):
        leaves = leaves.where(level.weight(path) > 0)

    parent_budgets = None
    for depth, (level, path) in enumerate(zip(levels, paths)):
        nodes = (
            leaves.groupBy(path.alias("node"))
            .agg(F.sum(floor(col("supply") * max_epochs)).alias("capacity"))
            .withColumn("weight", level.weight(col("node")))
            .withColumn("parent", F.slice("node", 1, depth))
        )
        if parent_budgets is None:
            nodes_with_budget = nodes.withColumn("shared", lit(budget).cast("long"))
        else:
            nodes_with_budget = nodes.join(parent_budgets, "parent")
        parent_budgets = _allocate_among_siblings(nodes_with_budget).toDF(
            "parent", "shared"
        )
    return leaves.join(parent_budgets.toDF("leaf", "budget"), "leaf")


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: cap saturated nodes at capacity and split the rest by weight."""
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("shared")
    saturation_order = Window.partitionBy("parent").orderBy(capacity / weight, "node")
    siblings = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_weight = F.sum(weight).over(siblings) - _exclusive_running_sum(
        weight, saturation_order
    )
    remaining_budget = parent_budget - _exclusive_running_sum(
        capacity, saturation_order
    )
    flagged_nodes = nodes.withColumn(
        "runs_out", capacity * remaining_weight <= remaining_budget * weight
    )

    is_saturated = col("runs_out")
    residual = parent_budget - F.sum(when(is_saturated, capacity).otherwise(0)).over(
        siblings
    )
    unsaturated_weight = F.sum(when(~is_saturated, weight))
    # Round the running total rather than each allocation so that the allocations sum exactly.
    cumulative_allocation = F.round(
        residual
        * (
            unsaturated_weight.over(saturation_order)
            / unsaturated_weight.over(siblings)
        )
    )
    allocation = col("given") - zeroifnull(lag("given").over(saturation_order))
    return flagged_nodes.withColumn("given", cumulative_allocation.cast("long")).select(
        "node", when(is_saturated, capacity).otherwise(allocation)
    )


def _plan_epochs(doc_sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's ``whole_epochs`` and its partial epoch's cutoff key, ``last_draw``."""
    leaves = materialize(
        leaves.select(
            "leaf",
            expr("budget DIV supply").cast("int").alias("whole_epochs"),
            (col("budget") % col("supply")).alias("wanted"),
            ceil(sqrt("members")).alias("blocks"),
        )
    )
    keyed_docs = (
        lookup_join(doc_sizes, leaves.where(col("wanted") > 0), ["leaf"], "inner")
        .withColumn("draw", _sampling_key(seed))
        .withColumn("block", floor(col("draw") / 2.0**64 * col("blocks")))
    )
    n_tokens = col("n_tokens")
    tokens_before_block = _exclusive_running_sum(
        n_tokens, Window.partitionBy("leaf").orderBy("block")
    )
    cutoff_blocks = (
        keyed_docs.groupBy("leaf", "block", "wanted")
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .withColumn("missing", col("wanted") - tokens_before_block)
        .where(col("missing").between(1, n_tokens))
        .select("leaf", "block", "missing")
    )
    tokens_before_key = _exclusive_running_sum(
        n_tokens, Window.partitionBy("leaf").orderBy("draw")
    )
    cutoff_keys = (
        keyed_docs.join(cutoff_blocks, ["leaf", "block"])
        .groupBy("leaf", "draw", "missing")
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .withColumn("is_taken", tokens_before_key < col("missing"))
        .where("is_taken")
        .groupBy("leaf")
        .agg(F.max("draw").alias("last_draw"))
    )
    return materialize(
        leaves.select("leaf", "whole_epochs").join(cutoff_keys, "leaf", "left")
    )


def _sampling_key(seed: int) -> Column:
    """Return the pseudorandom key that orders a document within its leaf's partial epoch."""
    return xxhash64(lit(seed), "whole_epochs", "doc_id")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
