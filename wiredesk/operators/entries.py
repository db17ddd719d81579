"""Process multi-phase feeds, whose short entries link to the full stories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    collect_list,
    collect_set,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import ColumnOrName, null_to_empty
from wiredesk.functions.text import strip_newlines
from wiredesk.mappings import BUILT_IN, FeedTypes, map_entries
from wiredesk.operators.gates import NEW, SAME, UPDATED
from wiredesk.operators.joins import (
    broadcast_or_bloom_join,
    last_per_key,
    lookup_join,
    filter_by_keys,
)
from wiredesk.operators.ordered import latest, with_running_aggregates
from wiredesk.operators.registry import MULTI
from wiredesk.operators.state import build_field_writes
from wiredesk.sources.scratch import materialize

ITEM_ORDER = ("poll_id", "pos")

SKIPPED, MISSING = "skipped", "missing"


def parse_entries(
    items: DataFrame, columns: Sequence[str] = (), feed_types: FeedTypes = BUILT_IN
) -> DataFrame:
    """Add ``is_entry`` to items and, for entries, the key, update marker, links and ``columns``.

    ``items`` must include the publisher's ``route``, ``feed_type`` and ``source_type``.
    ``story_links`` holds the links that make up the story, and ``source_url`` is the last of them.
    """
    entry_xml = when(col("route") == MULTI, col("item_xml"))
    mapped = map_entries(
        items, entry_xml, ["guid", "update_test", "links", *columns], feed_types
    )
    link_url = null_to_empty(get("links", 0))
    links = transform("links", _trim_url)
    multi_link_types = [
        name for name, feed_type in feed_types.items() if feed_type.loads_all_links
    ]
    loads_all_links = col("feed_type").isin(multi_link_types)
    first_link = _trim_url(link_url)
    # Use `links`, not `story_links`: Spark cannot compile this lookup for an array of known length.
    last_link = try_element_at(links, lit(-1))
    return mapped.withColumnRenamed("is_mapped", "is_entry").withColumns(
        {
            "entry_key": keys.content_key("source_type", "guid"),
            "link_url": link_url,
            "links": links,
            "story_links": when(loads_all_links, links).otherwise(array(first_link)),
            "source_url": when(loads_all_links, last_link).otherwise(first_link),
        }
    )


def resolve_fetch_ids(
    entries: DataFrame, links_column: str, linked_docs: DataFrame
) -> DataFrame:
    """Add or replace ``fetch_ids``: the ID of each link's latest successful download, or null.

    Document bodies are not shuffled. ``entries`` is read twice, so it should be materialized.
    """
    other_columns = [
        name for name in entries.columns if name not in (*ITEM_ORDER, "fetch_ids")
    ]
    entry_links = entries.select(
        *ITEM_ORDER,
        struct(*other_columns).alias("entry"),
        posexplode_outer(links_column).alias("no", "url"),
    )
    downloads = linked_docs.where(isnotnull("body")).select("url", "fetch_id")
    matched_downloads = filter_by_keys(downloads, "url", entry_links.select("url"))
    latest_downloads = matched_downloads.groupBy("url").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    indexed_fetch_ids = collect_list(when(isnotnull("no"), struct("no", "fetch_id")))
    return (
        lookup_join(entry_links, latest_downloads, ["url"])
        .groupBy(*ITEM_ORDER, "entry")
        .agg(sort_array(indexed_fetch_ids)["fetch_id"].alias("fetch_ids"))
        .select(*ITEM_ORDER, "entry.*", "fetch_ids")
    )


def is_downloaded() -> Column:
    """Return whether an entry has at least one link and a fetch ID for every link."""
    return (size("fetch_ids") > 0) & ~exists("fetch_ids", isnull)


def attach_documents(entries: DataFrame, linked_docs: DataFrame) -> DataFrame:
    """Add ``document``: the downloads in ``fetch_ids``, concatenated in order without line breaks.

    The column is null unless ``is_downloaded`` is true, which prevents partially loaded stories.
    ``entries`` must be materialized, as its IDs prefilter the downloads before text is shuffled.
    """
    entry_struct = struct(*(name for name in entries.columns if name not in ITEM_ORDER))
    entry_fetches = entries.where(is_downloaded()).select(
        *ITEM_ORDER,
        entry_struct.alias("entry"),
        posexplode("fetch_ids").alias("no", "fetch_id"),
    )
    # Deduplicate with collect_set, since a download may have been ingested twice.
    sorted_documents = sort_array(
        collect_set(struct("no", strip_newlines("body").alias("text")))
    )
    return (
        broadcast_or_bloom_join(
            entry_fetches, linked_docs.select("fetch_id", "body"), "fetch_id"
        )
        .groupBy(*ITEM_ORDER, "entry")
        .agg(array_join(sorted_documents["text"], "").alias("document"))
        .select(*ITEM_ORDER, "entry.*", "document")
        .unionByName(entries.where(~is_downloaded()), allowMissingColumns=True)
    )


def detect_entry_changes(
    entries: DataFrame, linked_docs: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add ``fetch_ids``, ``old_update_test`` and a ``status`` indicating whether to load the story.

    An entry without an update marker is ``skipped``. An entry whose story needs loading but was not
    fully downloaded is ``missing``; its marker is not saved, so the next poll retries it.

    Args:
        stored: state from previous runs, with ``entry_key`` and ``loaded_mark``.
    """
    marker = col("update_test")
    old_marker = col("old_update_test")
    resolved = resolve_fetch_ids(entries, "story_links", linked_docs).withColumn(
        "loaded_mark", when((marker != "") & is_downloaded(), marker)
    )
    aggregates = {"old_update_test": latest("loaded_mark")}
    status = (
        when(marker == "", SKIPPED)
        .when(marker == old_marker, SAME)
        .when(~is_downloaded(), MISSING)
        .when(old_marker.isNull(), NEW)
        .otherwise(UPDATED)
    )
    return (
        with_running_aggregates(
            resolved,
            ["entry_key"],
            ITEM_ORDER,
            aggregates,
            start=stored,
            sample_from=entries,
        )
        .withColumns({"status": status, "old_update_test": null_to_empty(old_marker)})
        .drop("loaded_mark")
    )


def filter_entries_to_load(entries: DataFrame) -> DataFrame:
    """Return entries with a new or changed update marker, even if the story was not downloaded."""
    return entries.where(col("status").isin(NEW, UPDATED, MISSING))


def build_entry_writes(loaded_entries: DataFrame) -> DataFrame:
    """Build state rows for each loaded entry's marker, URL and title and each story's entry key."""

    def build_latest_writes(key: str, **fields: str) -> DataFrame:
        latest_entries = last_per_key(
            loaded_entries.select(key, *ITEM_ORDER, *fields.values()), [key], ITEM_ORDER
        )
        return build_field_writes(
            latest_entries, key, fields, log="feed_polls", write_id="poll_id"
        )

    entry_fields = {
        "updateTest": "update_test",
        "sourceURL": "source_url",
        "title": "entry_title",
    }
    return build_latest_writes("entry_key", **entry_fields).unionByName(
        build_latest_writes("content_key", entryKey="entry_key")
    )


def concat_linked_documents(entries: DataFrame, linked_docs: DataFrame) -> DataFrame:
    """Concatenate all documents linked from each entry, whether or not they belong to its story.

    ``entries`` should be materialized. ``joined_text`` is null unless the entry has links and all
    of them were downloaded.
    """
    resolved = resolve_fetch_ids(
        entries.select(*ITEM_ORDER, "links"), "links", linked_docs
    )
    return attach_documents(materialize(resolved), linked_docs).select(
        *ITEM_ORDER,
        size("links").alias("link_count"),
        size(F.filter("fetch_ids", isnull)).alias("missing_count"),
        try_element_at("links", lit(-1)).alias("source_url"),
        col("document").alias("joined_text"),
    )


def _trim_url(url: ColumnOrName) -> Column:
    return btrim(url, lit(" \t\r\n"))
