"""Parse downloaded feed documents and split them into items."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    isnull,
    length,
    md5,
    posexplode,
    reverse,
    size,
    when,
)

from wiredesk.functions import xml
from wiredesk.functions.text import strip_newlines
from wiredesk.functions.xml_reader import First
from wiredesk.operators.gates import content_gate
from wiredesk.operators.joins import (
    broadcast_or_bloom_join,
    join_registry,
    last_per_key,
)
from wiredesk.operators.registry import SINGLE
from wiredesk.operators.state import build_field_writes
from wiredesk.operators.stories import READER_SETTINGS

# The values of `load_status` for a poll that could not be read.
LOAD_ERROR_STATUSES = ("no_publisher", "missing", "malformed")

# Publisher settings that downstream stages need for each item.
ITEM_SETTINGS = ("feed_key", "route", *READER_SETTINGS)


def load_documents(polls: DataFrame) -> DataFrame:
    """Return each polled document's size, digest and root element, plus its text if malformed."""
    documents = polls.withColumn("document", strip_newlines("body")).withColumn(
        "root_name", xml.root_name("document")
    )
    return documents.select(
        "poll_id",
        when(isnull("body"), "missing")
        .when(isnull("root_name"), "malformed")
        .otherwise("ok")
        .alias("status"),
        length("document").alias("doc_chars"),
        md5("document").alias("doc_md5"),
        "root_name",
        when(isnull("root_name"), col("body")).alias("rejected_text"),
    ).dropDuplicates(["poll_id"])


def split_polls(
    polls: DataFrame, publishers: DataFrame, *, distinct: bool = True
) -> DataFrame:
    """Split each publisher's polls into one row per item, with ``pos`` in delivery order.

    Args:
        distinct: deduplicate polls by ``poll_id``. This shuffles the text, so callers that reduce
            the items should deduplicate afterwards instead.
    """
    poll_columns = ["poll_id", "pub_key", *ITEM_SETTINGS]
    with_spans = _with_item_spans(polls, publishers, "inner").where(size("spans") > 0)
    poll_items = with_spans.select(
        *poll_columns, xml.extract_spans("document", "spans").alias("items")
    )
    if distinct:
        poll_items = poll_items.dropDuplicates(["poll_id"])
    return poll_items.select(
        *poll_columns, posexplode("items").alias("pos", "item_xml")
    )


def joined_digest(items: Column) -> Column:
    """Return the MD5 digest of an array of items concatenated in order."""
    return md5(array_join(items, ""))


def index_polls(
    polls: DataFrame,
    publishers: DataFrame,
    how: str = "left",
    digest_fn: Callable[[Column], Column] = joined_digest,
) -> DataFrame:
    """Build an index with one narrow row per poll, for feed change detection and reporting.

    ``spans`` locates the items, in delivery order, and ``digest`` hashes their text; it is null if
    there are no items. ``load_status`` is ``ok``, ``empty`` or one of ``LOAD_ERROR_STATUSES``, in
    which case ``rejected_text`` holds the body. The publisher's ``ITEM_SETTINGS`` are included so
    that downstream stages do not have to shuffle text to rejoin the registry.

    Args:
        how: join type. ``inner`` drops polls with no matching publisher instead of rejecting them.
    """
    has_items = size("spans") > 0
    is_rejected = isnull("feed_key") | isnull("spans")
    poll_index = _with_item_spans(polls, publishers, how).select(
        "poll_id",
        "pub_key",
        "fetched_at",
        *ITEM_SETTINGS,
        when(isnull("feed_key"), "no_publisher")
        .when(isnull("body"), "missing")
        .when(isnull("spans"), "malformed")
        .when(has_items, "ok")
        .otherwise("empty")
        .alias("load_status"),
        "spans",
        when(has_items, size("spans")).otherwise(0).alias("item_count"),
        when(has_items, digest_fn(xml.extract_spans("document", "spans"))).alias(
            "digest"
        ),
        when(is_rejected, col("body")).alias("rejected_text"),
    )
    return poll_index.dropDuplicates(["poll_id"])


def detect_poll_changes(
    poll_index: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add ``old_digest`` and ``status`` to a poll index. Polls without items get a null status.

    Args:
        stored: state from previous runs, with ``feed_key`` and ``digest``.
    """
    matched_polls = poll_index.where(isnotnull("feed_key")).drop("rejected_text")
    classified = content_gate(
        matched_polls, "feed_key", ["poll_id"], "digest", stored=stored
    )
    return classified.withColumnRenamed("old_value", "old_digest")


def digest_writes(changed_polls: DataFrame) -> DataFrame:
    """Build state rows with the digest of each feed's latest changed poll."""
    latest_polls = last_per_key(
        changed_polls.select("feed_key", "poll_id", "digest"), ["feed_key"], ["poll_id"]
    )
    return build_field_writes(
        latest_polls,
        "feed_key",
        {"md5": "digest"},
        log="feed_polls",
        write_id="poll_id",
    )


def extract_items(polls: DataFrame, poll_index: DataFrame) -> DataFrame:
    """Extract ``pos`` and ``item_xml`` for polls in the ``poll_index`` table without reparsing."""
    indexed_polls = broadcast_or_bloom_join(
        poll_index, polls.select("poll_id", "body"), "poll_id"
    )
    documents = (
        indexed_polls.select("*", _document_bytes())
        .drop("body")
        .dropDuplicates(["poll_id"])
    )
    items = posexplode(xml.extract_spans("document", "spans")).alias("pos", "item_xml")
    return documents.select("*", items).drop("document", "spans")


def with_item_guid(items: DataFrame) -> DataFrame:
    """Add ``item_guid`` from each single-phase item's direct ``guid`` child, or null if absent."""
    single_phase_xml = when(col("route") == SINGLE, col("item_xml"))
    fields = xml.read_fields(single_phase_xml, guid=First("*/guid", default=None))
    return items.withColumn("item_guid", fields["guid"])


def _document_bytes() -> Column:
    return strip_newlines("body").cast("binary").alias("document")


def _with_item_spans(polls: DataFrame, publishers: DataFrame, how: str) -> DataFrame:
    publisher_columns = ["pub_key", "item_namespace", "is_reversed", *ITEM_SETTINGS]
    return (
        join_registry(
            polls, "poll_id", publishers.select(*publisher_columns), "pub_key", how
        )
        .select("*", _document_bytes())
        .withColumn(
            "spans", xml.element_spans("document", "item_element", "item_namespace")
        )
        .withColumn(
            "spans", when(col("is_reversed"), reverse("spans")).otherwise(col("spans"))
        )
    )
