"""Reports on story syndication across feeds. All functions expect stories that have a guid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wiredesk.functions.text import normalize_space
from wiredesk.operators.graphs import connected_components, page_rank
from wiredesk.operators.joins import lookup_join
from wiredesk.sources.scratch import materialize

ORIGIN_RANK_ITERATIONS = 20


def feed_overlap(stories: DataFrame, block_size: int = 256) -> DataFrame:
    """Compute the shared story count, Jaccard similarity and first-arrival count per feed pair.

    Returns one row per pair of feeds with stories in common. Stories with the same ordered feed
    sequence are pre-aggregated, so each sequence is exploded into pairs only once. A story in more
    than ``block_size`` feeds is split into tiles to distribute the work across tasks.
    """
    first_arrivals = _first_arrivals_per_feed(stories)
    sequence = col("lineup")
    ordered_pairs = (
        _count_feed_sequences(first_arrivals, block_size)
        .select("*", posexplode(sequence).alias("place", "earlier"))
        .withColumn(
            "later", explode(F.slice(sequence, col("place") + 2, size(sequence)))
        )
        .where(col("is_diagonal") | (col("earlier.block") != col("later.block")))
    )
    earlier = col("earlier.pub_key")
    later = col("later.pub_key")
    overlaps = ordered_pairs.groupBy(
        least(earlier, later).alias("feed_a"), greatest(earlier, later).alias("feed_b")
    ).agg(
        F.sum("stories").alias("shared_stories"),
        F.sum(when(earlier < later, col("stories")).otherwise(0)).alias("a_first"),
    )
    sizes = first_arrivals.groupBy("pub_key").count()
    for side in ("a", "b"):
        overlaps = lookup_join(
            overlaps, sizes.toDF(f"feed_{side}", f"size_{side}"), [f"feed_{side}"]
        )
    shared = col("shared_stories")
    jaccard = shared / (col("size_a") + col("size_b") - shared)
    return overlaps.select(
        "feed_a", "feed_b", shared, jaccard.alias("jaccard"), "a_first"
    )


def feed_origin_rank(
    stories: DataFrame, iterations: int = ORIGIN_RANK_ITERATIONS
) -> DataFrame:
    """Compute feed PageRank, with edges from each feed to the feeds that originated its stories."""
    arrivals = _first_arrivals_per_feed(stories)
    origins = arrivals.groupBy("content_key").agg(
        min_by("pub_key", "first_id").alias("target")
    )
    edges = materialize(
        lookup_join(arrivals, origins, ["content_key"])
        .groupBy(col("pub_key").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    is_self_loop = col("source") == col("target")
    feeds = edges.groupBy(col("source").alias("node")).agg(
        F.sum(when(is_self_loop, col("weight")).otherwise(0)).alias("originated")
    )
    ranked = page_rank(feeds, edges.where(~is_self_loop), iterations)
    return ranked.withColumnsRenamed({"node": "pub_key", "score": "origin_score"})


def duplicate_groups(stories: DataFrame) -> DataFrame:
    """Group content keys that are transitively linked by a matching title or content.

    ``stories`` must have ``post_title`` and ``content``. Each key is linked only to the minimum key
    with the same fingerprint, so even a very common title adds just one edge per story.
    """

    def build_fingerprint(prefix: str, value: Column) -> Column:
        return unhex(md5(concat(lit(prefix), nullif(value, lit("")))))

    fingerprints = array(
        build_fingerprint("title:", lower(normalize_space("post_title"))),
        build_fingerprint("content:", normalize_space("content")),
    )
    story_fingerprints = materialize(
        stories.select(
            "content_key", explode(fingerprints).alias("fingerprint")
        ).distinct()
    )
    linkable = story_fingerprints.where(isnotnull("fingerprint"))
    min_keys = linkable.groupBy("fingerprint").agg(F.min("content_key").alias("anchor"))
    edges = lookup_join(linkable, min_keys, ["fingerprint"]).select(
        "content_key", "anchor"
    )

    components = connected_components(edges).toDF("content_key", "group_key")
    group_sizes = components.groupBy("group_key").agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = (
        story_fingerprints.select("content_key")
        .distinct()
        .join(components, "content_key", "left")
        .withColumn("group_key", coalesce("group_key", "content_key"))
    )
    return lookup_join(grouped, group_sizes, ["group_key"]).fillna(1, ["group_size"])


def _first_arrivals_per_feed(stories: DataFrame) -> DataFrame:
    """Return the first arrival ID for each story and feed."""
    return materialize(
        stories.groupBy("content_key", "pub_key").agg(
            F.min("arrival_id").alias("first_id")
        )
    )


def _count_feed_sequences(first_arrivals: DataFrame, block_size: int) -> DataFrame:
    """Count stories per ``lineup``, the sequence of a tile's feeds in arrival order.

    Each story's feeds are hashed into blocks. A tile is a pair of blocks, or a single block if it
    is on the diagonal.
    """
    block_counts = (
        first_arrivals.groupBy("content_key")
        .count()
        .where(col("count") > 1)
        .select("content_key", ceil(col("count") / block_size).alias("blocks"))
    )
    tiled = (
        lookup_join(first_arrivals, block_counts, ["content_key"], "inner")
        .withColumn("block", pmod(xxhash64("pub_key"), col("blocks")))
        .withColumn("partner", explode(F.sequence(lit(0), col("blocks") - 1)))
    )
    sorted_arrivals = sort_array(collect_list(struct("first_id", "pub_key", "block")))
    return (
        tiled.groupBy(
            "content_key",
            least("block", "partner").alias("row"),
            greatest("block", "partner").alias("column"),
        )
        .agg(
            transform(sorted_arrivals, lambda feed: feed.dropFields("first_id")).alias(
                "lineup"
            )
        )
        .groupBy("lineup", (col("row") == col("column")).alias("is_diagonal"))
        .agg(count("*").alias("stories"))
    )
