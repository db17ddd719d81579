"""Reports on feed health, ingest volume and item changes between polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    to_date,
    when,
)

from wiredesk.functions.text import normalize_space
from wiredesk.functions.xml import read_fields
from wiredesk.functions.xml_reader import First
from wiredesk.operators.feeds import LOAD_ERROR_STATUSES
from wiredesk.operators.gates import NEW, SAME, UPDATED, passes_gate
from wiredesk.operators.joins import lookup_join
from wiredesk.operators.ordered import latest, with_running_aggregates
from wiredesk.plans.ingest import Ingest
from wiredesk.sources.scratch import materialize

# The child element that identifies an item, by feed type. All other types use Atom's `id`.
ITEM_ID_ELEMENTS = {"RSS": "guid", "GenericXML": "cId", "Migration": "article_uid"}


def feed_health(gated_polls: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return each publisher's poll counts by result, last change and current failure streak."""
    failed = col("load_status").isin(*LOAD_ERROR_STATUSES)
    last_success = (
        gated_polls.where(~failed)
        .groupBy("pub_key")
        .agg(F.max("poll_id").alias("good_id"))
    )
    counts = {
        "polls": F.count("*"),
        "failed_polls": count_if(failed),
        "empty_polls": count_if(col("load_status") == "empty"),
        "changed_polls": count_if(passes_gate()),
        "unchanged_polls": count_if(col("status") == SAME),
    }
    is_in_streak = isnull("good_id") | (col("poll_id") > col("good_id"))
    health = (
        lookup_join(gated_polls, last_success, ["pub_key"])
        .groupBy("pub_key")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(when(passes_gate(), col("fetched_at"))).alias("last_change_at"),
            count_if(is_in_streak).alias("failing_streak"),
        )
    )
    all_feeds = publishers.select("pub_key").join(health, "pub_key", "left")
    return all_feeds.fillna(0, [*counts, "failing_streak"])


def ingest_funnel(ingest: Ingest) -> DataFrame:
    """Count the records remaining after each ingest stage, by poll date and feed type."""
    # Unreadable stories never reach change detection, so count them from the loaded records.
    unreadable = ingest.records.where(col("read_status") != "ok").select("poll_id")
    story_counts = (
        ingest.gated_stories.select("poll_id", "status")
        .unionByName(unreadable, allowMissingColumns=True)
        .groupBy("poll_id")
        .agg(
            F.count("*").alias("stories_loaded"),
            count_if(col("status") == NEW).alias("new_stories"),
            count_if(col("status") == UPDATED).alias("updated_stories"),
        )
    )
    story_columns = story_counts.columns[1:]
    return (
        ingest.gated_polls.join(story_counts, "poll_id", "left")
        .fillna(0, story_columns)
        .groupBy(
            to_date("fetched_at").alias("poll_date"),
            coalesce("feed_type", lit("none")).alias("feed_type"),
        )
        .agg(
            F.count("*").alias("polls"),
            count_if(passes_gate()).alias("changed_polls"),
            F.sum("item_count").alias("items_seen"),
            F.sum(when(passes_gate(), col("item_count")).otherwise(0)).alias(
                "items_passed"
            ),
            *(F.sum(name).alias(name) for name in story_columns),
        )
    )


def item_changes(items: DataFrame) -> DataFrame:
    """Return the items ``added``, ``edited`` or ``removed`` in each poll, matched by id.

    Each poll is compared with the feed's previous non-empty poll. Only item digests are shuffled:
    once for their own poll and once as the next poll's baseline. ``items`` may contain duplicates.
    """
    versions = materialize(
        _with_item_id(items).select(
            "poll_id", "pub_key", "pos", "item_id", md5("item_xml").alias("digest")
        )
    )
    polls = with_running_aggregates(
        versions.where(col("pos") == 0).select("pub_key", "poll_id"),
        ["pub_key"],
        ["poll_id"],
        {"previous_poll_id": latest("poll_id")},
        distinct=True,
    )
    polls_to_compare = polls.withColumn(
        "side_id", explode(array_compact(array("poll_id", "previous_poll_id")))
    )
    versions_with_id = versions.where(col("item_id") != "").withColumnRenamed(
        "poll_id", "side_id"
    )

    def get_digest(poll_col: str) -> Column:
        return min_by("digest", when(col("side_id") == col(poll_col), col("pos")))

    current_digest = get_digest("poll_id")
    previous_digest = get_digest("previous_poll_id")
    change_kind = (
        when(previous_digest.isNull(), "added")
        .when(current_digest.isNull(), "removed")
        .when(current_digest != previous_digest, "edited")
    )
    return (
        polls_to_compare.join(versions_with_id.drop("pub_key").hint("merge"), "side_id")
        .groupBy("poll_id", "item_id", "pub_key", "previous_poll_id")
        .agg(change_kind.alias("change_kind"))
        .where(isnotnull("change_kind"))
    )


def _with_item_id(items: DataFrame) -> DataFrame:
    elements = {name: First(f"*/{name}") for name in (*ITEM_ID_ELEMENTS.values(), "id")}
    ids_by_feed_type = [
        when(col("feed_type") == feed_type, col(f"ids.{element}"))
        for feed_type, element in ITEM_ID_ELEMENTS.items()
    ]
    return items.withColumn("ids", read_fields("item_xml", **elements)).withColumn(
        "item_id", normalize_space(coalesce(*ids_by_feed_type, "ids.id"))
    )
