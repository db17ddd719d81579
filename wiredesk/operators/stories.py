"""Parse story XML into typed records and deduplicate stories through change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    md5,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import ColumnOrName
from wiredesk.functions.text import hyphenate
from wiredesk.mappings import BUILT_IN, FeedTypes, map_stories
from wiredesk.operators.errors import build_error_rows
from wiredesk.operators.gates import content_gate
from wiredesk.operators.joins import join_registry, last_per_key
from wiredesk.operators.state import build_field_writes

# Publisher settings required to parse a story.
READER_SETTINGS = ("pubid", "feed_type", "source_type", "item_element", "item_out_root")

# Columns that `parse_stories` always adds.
RECORD_COLUMNS = ("read_status", "rejected_text", "guid", "content_key", "story_md5")

# Story state fields whose names cannot be used as category names.
_RESERVED_FIELDS = ("md5", "title", "viewuri", "updateTest", "sourceURL", "entryKey")


def restore_root_tag(story_xml: ColumnOrName) -> Column:
    """Replace the story's bare start tag with the publisher's full root tag, if configured."""
    bare_tag = concat(lit("<"), "item_element", lit(">"))
    return coalesce(replace(story_xml, bare_tag, "item_out_root"), story_xml)


def prepare_story_texts(
    story_docs: DataFrame, publishers: DataFrame, how: str = "left"
) -> DataFrame:
    """Join incoming stories to their publisher's ``READER_SETTINGS`` and derive ``story_text``."""
    settings = publishers.select("pub_key", *READER_SETTINGS)
    return (
        join_registry(story_docs, "arrival_id", settings, "pub_key", how)
        .withColumn("story_text", restore_root_tag("story_xml"))
        .drop("story_xml")
    )


def parse_stories(
    texts: DataFrame, columns: Sequence[str] = (), feed_types: FeedTypes = BUILT_IN
) -> DataFrame:
    """Add ``guid``, ``content_key``, ``story_md5`` and the mapped ``columns`` to story texts.

    ``read_status`` is ``ok`` or the first of ``no_publisher``, ``unknown_type`` and ``malformed``
    that applies. Unless it is ``ok``, those columns are null and ``rejected_text`` is set.
    """
    mapped_columns = list(dict.fromkeys(["guid", *columns]))
    is_mapped = col("is_mapped")
    values = {
        **{name: col(name) for name in mapped_columns},
        "content_key": keys.content_key("source_type", "guid"),
        "story_md5": md5("story_text"),
    }
    return (
        map_stories(texts, "story_text", mapped_columns, feed_types)
        .withColumns(
            {
                "read_status": when(is_mapped, "ok")
                .when(isnull("pubid"), "no_publisher")
                .when(col("feed_type").isin(*feed_types), "malformed")
                .otherwise("unknown_type"),
                "rejected_text": when(~is_mapped, col("story_text")),
                **{name: when(is_mapped, value) for name, value in values.items()},
            }
        )
        .drop("is_mapped")
    )


def readable(records: DataFrame) -> DataFrame:
    """Return the story records that parsed successfully."""
    return records.where(col("read_status") == "ok").drop(
        "read_status", "rejected_text"
    )


def build_story_errors(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build error rows, including the rejected text, for stories that could not be parsed."""
    rejected = records.where(col("read_status") != "ok")
    return build_error_rows(
        rejected, "story_reader", "read_status", [*order_by, "pub_key"], "rejected_text"
    )


def filter_stories_with_guid(stories: DataFrame) -> DataFrame:
    """Keep stories that have a guid. Unrelated stories without one collide on the content key."""
    return stories.where(col("guid") != "")


def detect_story_changes(
    records: DataFrame, order_by: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Return the parsed stories with ``old_md5`` and ``status``, compared across all feeds.

    Args:
        stored: the ``content_key`` and ``story_md5`` values persisted by previous runs.
    """
    classified = content_gate(
        readable(records), "content_key", order_by, "story_md5", stored=stored
    )
    return classified.withColumnRenamed("old_value", "old_md5")


def aggregate_story_feeds(
    changed: DataFrame, publishers: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each story's latest digest, title and view URI, and the ``feeds`` of all its versions.

    ``feeds`` maps each hyphenated category to the URL of the last feed that supplied a version in
    that category. Versions are deduplicated per category first, so only map entries are collected.
    """
    columns = ["story_md5", "title", "view_uri"]
    sources = publishers.select(
        "pub_key", "url", when(isnotnull("url"), hyphenate("cat")).alias("category")
    )
    versions = changed.select("content_key", "pub_key", *order_by, *columns).join(
        sources, "pub_key"
    )
    latest_per_category = last_per_key(
        versions.drop("pub_key"), ["content_key", "category"], order_by
    )
    feed = when(isnotnull("category"), struct("category", "url"))
    return (
        latest_per_category.groupBy("content_key")
        .agg(
            max_by(struct(*order_by, *columns), struct(*order_by)).alias("latest"),
            map_from_entries(sort_array(collect_list(feed))).alias("feeds"),
        )
        .select("content_key", "latest.*", "feeds")
    )


def build_story_writes(story_feeds: DataFrame, log: str, write_id: str) -> DataFrame:
    """Build state rows from ``aggregate_story_feeds``: digest, title, view URI and categories."""
    fields = {"md5": "story_md5", "title": "title", "viewuri": "view_uri"}
    categories = F.filter(
        map_entries("feeds"), lambda feed: ~feed["key"].isin(*_RESERVED_FIELDS)
    )
    return build_field_writes(
        story_feeds, "content_key", fields, more=categories, log=log, write_id=write_id
    )


def build_category_errors(publishers: DataFrame) -> DataFrame:
    """Build error rows for publishers whose category ``build_story_writes`` skips as reserved."""
    conflicting = publishers.where(
        isnotnull("url") & hyphenate("cat").isin(*_RESERVED_FIELDS)
    )
    return build_error_rows(
        conflicting, "story_reader", lit("reserved_category"), ["pub_key"], "cat"
    )


def explode_images(posts: DataFrame) -> DataFrame:
    """Explode ``images`` and flatten its fields, marking the first image as ``featured``."""
    return (
        posts.select("*", posexplode("images").alias("pos", "image"))
        .select("*", (col("pos") == 0).alias("featured"), "image.*")
        .drop("images", "image")
    )


def keep_last_image(posts: DataFrame) -> DataFrame:
    """Keep only the last element of ``images``, for sites that accept a single image per post."""
    return posts.withColumn("images", F.slice("images", -1, 1))
