"""Train/holdout splitting and size-limited sampling of training data."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from wiredesk.llm.text import MEGABYTE, readable
from wiredesk.operators.joins import lookup_join
from wiredesk.sources.scratch import materialize

FOLDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the data collected to the driver for training, regardless of corpus size."""

    rows: int
    text_bytes: int = 16 * MEGABYTE


def is_held_out(key_col: str = "doc_id") -> Column:
    """Return true for the 20% of ids held out for model evaluation."""
    return crc32(col(key_col).cast("string")) % FOLDS == 0


def training_sample(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int = 0
) -> pa.Table:
    """Collect a class-balanced sample of distinct ``text``, ``label`` pairs in deterministic order.

    ``texts`` must have columns (key, text) and ``labels`` (key, label), in that order. Null keys,
    null labels and empty texts are excluded. A rare label contributes all of its rows, and its
    unused quota goes to the other labels. If the sample exceeds the byte limit, the longest texts
    are dropped.
    """
    labels = labels.toDF("key", "label").dropna()
    candidates = lookup_join(
        labels, labels.groupBy("label").count(), ["label"], "inner"
    )
    return _collect_sample(texts, candidates, limits, seed)


def unlabelled_sample(
    texts: DataFrame, limits: SampleLimits, seed: int = 0
) -> list[str]:
    """Sample texts as in ``training_sample``, treating them all as a single class."""
    keys = texts.toDF("key", "text").select("key").dropna()
    candidates = keys.withColumns({"label": lit(True), "count": lit(1)})
    return _collect_sample(texts, candidates, limits, seed)["text"].to_pylist()


def _collect_sample(
    texts: DataFrame, candidates: DataFrame, limits: SampleLimits, seed: int
) -> pa.Table:
    # Approximate each row's rank within its label as a uniform value times the label count.
    rank = (xxhash64(lit(seed), "key") / 2.0**64 + 0.5) * col("count")
    sampled_keys = candidates.orderBy(rank, "key", "label").limit(limits.rows)
    sample = materialize(
        texts.toDF("key", "text")
        .join(broadcast(sampled_keys), "key")
        .where(octet_length("text").between(1, limits.text_bytes))
        .groupBy("key", "label")
        .agg(F.min(readable("text")).alias("text"))
        .withColumns(
            {"bytes": octet_length("text"), "digest": xxhash64("text", "label")}
        )
    )
    capped = sample.join(
        broadcast(_select_shortest_keys(sample, limits.text_bytes)), ["key", "digest"]
    )
    sort_keys = [(name, "ascending") for name in ("bytes", "text", "label")]
    return capped.toArrow().sort_by(sort_keys).select(["text", "label"])


def _select_shortest_keys(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select one ``key`` per distinct pair, shortest first, up to ``max_bytes`` in total.

    Uses only sizes and digests, so the texts are not read.
    """
    pairs = sample.groupBy("bytes", "digest").agg(F.min("key").alias("key"))
    cum_bytes = F.sum("bytes").over(Window.orderBy("bytes", "digest"))
    return (
        pairs.withColumn("fits", cum_bytes <= max_bytes)
        .where("fits")
        .select("key", "digest")
    )
