"""Reports on story version history, missed deliveries and taxonomy gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from wiredesk.operators.fanout import fan_out, look_up_tags
from wiredesk.operators.gates import passes_gate
from wiredesk.operators.joins import lookup_join
from wiredesk.operators.ordered import (
    running_count_if,
    with_running_aggregates,
    with_row_number,
)
from wiredesk.sources.scratch import materialize


def story_versions(gated: DataFrame) -> DataFrame:
    """Return one row per story version, given the story gate's output with a ``title`` column.

    A version's sightings are the arrival that introduced it and any unchanged arrivals after it.
    ``is_revert`` flags a version whose content matches an earlier version of the same story.
    """
    arrivals = materialize(
        gated.select(
            "content_key",
            "arrival_id",
            "pub_key",
            "received_at",
            "story_md5",
            "title",
            "status",
        )
    )
    numbered = with_running_aggregates(
        arrivals,
        ["content_key"],
        ["arrival_id"],
        {"before": running_count_if(passes_gate())},
    )
    version_no = (col("before") + passes_gate().cast("long")).cast("int")

    # An arrival that opens a version also closes the previous one, so assign it to both groups.
    closed_version_no = when(passes_gate() & (version_no > 1), version_no - 1)
    version_nos = array_compact(array(version_no, closed_version_no))
    exploded = numbered.select("*", posexplode(version_nos).alias("role", "version_no"))
    is_sighting = col("role") == 0
    versions = exploded.groupBy("content_key", "version_no").agg(
        min_by("story_md5", "arrival_id").alias("story_md5"),
        min_by("title", "arrival_id").alias("title"),
        F.min("arrival_id").alias("from_arrival_id"),
        F.min(when(~is_sighting, col("arrival_id"))).alias("to_arrival_id"),
        count_if(is_sighting).alias("seen_count"),
        count_distinct(when(is_sighting, col("pub_key"))).alias("feed_count"),
        F.min(when(is_sighting, col("received_at"))).alias("first_seen_at"),
    )
    join_keys = ["content_key", "story_md5"]
    first_seen = arrivals.groupBy(*join_keys).agg(F.min("arrival_id").alias("debut_id"))
    is_revert = col("debut_id") < col("from_arrival_id")
    return (
        lookup_join(versions, first_seen, join_keys)
        .withColumn("is_revert", is_revert)
        .drop("debut_id")
    )


def missed_deliveries(gated: DataFrame, routes: DataFrame) -> DataFrame:
    """Find stories a subscribed site never received because another feed sent the content first.

    Arrivals are pre-aggregated by story and feed before the fan-out to subscriptions.
    """
    per_feed = gated.groupBy("content_key", "pub_key").agg(
        F.min("arrival_id").alias("arrival_id"),
        count("*").alias("arrivals"),
        bool_or(passes_gate()).alias("has_passed"),
    )
    missed = (
        fan_out(per_feed, routes)
        .groupBy("delivered_key")
        .agg(
            F.min(struct("arrival_id", "sub_key", "site_name", "content_key")).alias(
                "first"
            ),
            F.sum("arrivals").alias("missed_count"),
            bool_or("has_passed").alias("is_delivered"),
        )
        .where(~col("is_delivered"))
        .select("delivered_key", "first.*", "missed_count")
    )
    origins = gated.groupBy("content_key").agg(
        min_by("pub_key", "arrival_id").alias("first_pub_key")
    )
    return lookup_join(missed, origins, ["content_key"])


def taxonomy_gaps(pairs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rank each site's subjects that have no tag mapping by the number of stories affected."""
    gaps = (
        look_up_tags(pairs.where(size("subjects") > 0), taxonomy)
        .where(isnull("tag_id") & (col("subject") != ""))
        .groupBy(coalesce("site_name", lit("null")).alias("site_name"), "subject")
        .agg(count_distinct("content_key").alias("story_count"))
    )
    ranked = with_row_number(
        materialize(gaps).withColumn("most_first", -col("story_count")),
        ["site_name"],
        ["most_first", "subject"],
        "gap_rank",
    )
    return ranked.select(
        "site_name", "subject", "story_count", col("gap_rank").cast("int")
    )
