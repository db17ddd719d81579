"""Extract new and changed stories from landed polls.

Three change-detection gates filter the data, each ahead of a more expensive step: feeds by a digest
of their items, multi-phase entries by their update marker, and stories by a digest of their text.
Each gate operates on narrow rows, and text is fetched only for the rows that pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wiredesk.mappings import BUILT_IN, FeedTypes, map_stories
from wiredesk.operators import entries, feeds, registry, stories
from wiredesk.operators.entries import ITEM_ORDER
from wiredesk.operators.errors import build_error_rows
from wiredesk.operators.gates import passes_gate
from wiredesk.operators.joins import broadcast_or_bloom_join, last_per_key, union_all
from wiredesk.operators.state import FIELD_KEY, State, get_stored_records
from wiredesk.plans import tables
from wiredesk.sources.scratch import materialize, scratch_scope
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables, repartition_small_scan

STORY_FIELDS = ("title", "view_uri", "subjects")

_ITEM_COLUMNS = (*ITEM_ORDER, "pub_key", "route")
_ENTRY_COLUMNS = (
    "entry_key",
    "entry_title",
    "update_test",
    "links",
    "story_links",
    "source_url",
)


@dataclass(frozen=True)
class Ingest:
    """The ingestion stages for one batch of polls, each computed lazily on first access.

    Attributes:
        inputs: source of the publishers and linked documents.
        state: state saved by earlier batches. If None, every feed and story starts as new.
        columns: the mapped story and post columns to include in ``stories``. Include
            ``story_text`` to retain the XML as well.
        only: a subset of the usable publishers. If set, polls from all others are ignored.
    """

    inputs: InputTables
    polls: DataFrame
    state: State | None = None
    columns: Sequence[str] = (*STORY_FIELDS, "story_text")
    feed_types: FeedTypes = field(default_factory=lambda: BUILT_IN)
    only: DataFrame | None = None

    @classmethod
    def of_all(cls, inputs: InputTables, only: DataFrame | None = None) -> Ingest:
        """Create an ``Ingest`` over all landed polls, starting from empty state."""
        return cls(
            inputs, repartition_small_scan(inputs.feed_polls, "poll_id"), only=only
        )

    @cached_property
    def publishers(self) -> DataFrame:
        """The publishers whose polls are ingested."""
        if self.only is not None:
            return self.only
        return registry.filter_usable_publishers(self.inputs.publishers)

    @cached_property
    def poll_index(self) -> DataFrame:
        """The parsed, deduplicated polls, without their text."""
        how = "left" if self.only is None else "inner"
        return materialize(feeds.index_polls(self.polls, self.publishers, how))

    @cached_property
    def gated_polls(self) -> DataFrame:
        """The polls of usable publishers, with their change status."""
        stored = get_stored_records(
            self.state, self.poll_index, "feed_key", digest="md5"
        )
        return feeds.detect_poll_changes(self.poll_index, stored)

    @cached_property
    def changed_polls(self) -> DataFrame:
        """The polls whose feed changed, without their text."""
        return materialize(self.gated_polls.where(passes_gate()))

    @cached_property
    def changed_items(self) -> DataFrame:
        """All items extracted from ``changed_polls``."""
        index = self.changed_polls.select(
            "poll_id", "pub_key", "spans", *feeds.ITEM_SETTINGS
        )
        return feeds.extract_items(self.polls, index)

    @cached_property
    def items(self) -> DataFrame:
        """The ``changed_items``, parsed by ``read_items``."""
        return self.read_items(self.changed_items)

    def read_items(self, items: DataFrame) -> DataFrame:
        """Parse each item as either a story or an entry that links to one."""
        is_story = col("route") == registry.SINGLE
        texts = entries.parse_entries(items, ["title"], self.feed_types).withColumns(
            {
                "entry_title": col("title"),
                "story_text": when(is_story, stories.restore_root_tag("item_xml")),
                "item_xml": when(~is_story & ~col("is_entry"), col("item_xml")),
            }
        )
        return materialize(
            stories.parse_stories(texts, self._early_fields, self.feed_types)
        )

    @cached_property
    def gated_entries(self) -> DataFrame:
        """The multi-phase entries, with their change status."""
        entry_df = self.items.where("is_entry").select(
            *_ITEM_COLUMNS, *stories.READER_SETTINGS, *_ENTRY_COLUMNS
        )
        stored = get_stored_records(
            self.state, entry_df, "entry_key", loaded_mark="updateTest"
        )
        return entries.detect_entry_changes(entry_df, self.inputs.linked_docs, stored)

    @cached_property
    def due_entries(self) -> DataFrame:
        """The entries that need loading, including those whose linked story is missing."""
        return materialize(entries.filter_entries_to_load(self.gated_entries))

    @cached_property
    def loads(self) -> DataFrame:
        """The entries that passed the entry gate, joined to their linked ``document``."""
        return entries.attach_documents(
            self.due_entries.where(passes_gate()), self.inputs.linked_docs
        )

    @cached_property
    def linked_stories(self) -> DataFrame:
        """The ``loads``, with each document parsed as a story."""
        texts = self.loads.withColumn(
            "story_text", stories.restore_root_tag("document")
        )
        parsed = stories.parse_stories(
            texts.drop("document"), self._early_fields, self.feed_types
        )
        return materialize(parsed)

    @cached_property
    def records(self) -> DataFrame:
        """Single- and multi-phase stories with key and digest. Remaining fields are mapped after the gate."""
        columns = [
            *_ITEM_COLUMNS,
            "feed_type",
            "story_text",
            *stories.RECORD_COLUMNS,
            *self._early_fields,
        ]
        single_phase = self.items.where(col("route") == registry.SINGLE).select(
            *columns
        )
        multi_phase = self.linked_stories.select(*columns, "entry_key", "source_url")
        return single_phase.unionByName(multi_phase, allowMissingColumns=True)

    @cached_property
    def gated_stories(self) -> DataFrame:
        """The key, digest and change status of each successfully parsed story."""
        digests = self.records.select(
            *ITEM_ORDER, "read_status", "content_key", "story_md5"
        )
        stored = get_stored_records(self.state, digests, "content_key", story_md5="md5")
        return stories.detect_story_changes(digests, ITEM_ORDER, stored)

    @cached_property
    def stories(self) -> DataFrame:
        """The new and changed stories, with the requested ``columns``."""
        changed_keys = materialize(
            self.gated_stories.where(passes_gate()).select(*ITEM_ORDER, "status")
        )
        changed = broadcast_or_bloom_join(
            changed_keys, stories.readable(self.records), *ITEM_ORDER
        )
        drop_columns = () if "story_text" in self.columns else ("story_text",)
        if missing_fields := [
            name for name in self.columns if name not in changed.columns
        ]:
            mapped = map_stories(changed, "story_text", missing_fields, self.feed_types)
            return materialize(mapped.drop("is_mapped", *drop_columns))
        return changed.drop(*drop_columns)

    @property
    def _early_fields(self) -> Sequence[str]:
        """The fields to extract with the key: ``STORY_FIELDS`` if that avoids a second parse."""
        return STORY_FIELDS if {*self.columns} <= {*STORY_FIELDS, "story_text"} else ()

    def feed_errors(self) -> DataFrame:
        """Return error rows for polls that failed to load."""
        rejected = self.poll_index.where(
            col("load_status").isin(*feeds.LOAD_ERROR_STATUSES)
        )
        id_columns = ["poll_id", "pub_key"]
        return build_error_rows(
            rejected, "feed_load", "load_status", id_columns, "rejected_text"
        )

    def link_errors(self) -> DataFrame:
        """Return error rows for entries whose linked story was not fully downloaded."""
        missing = self.due_entries.where(col("status") == entries.MISSING)
        id_columns = [*ITEM_ORDER, "pub_key"]
        return build_error_rows(
            missing, "multi_phase", lit("missing_document"), id_columns, "source_url"
        )

    def errors(self) -> DataFrame:
        """Return all poll, link, story and category errors."""
        active_publishers = self.publishers.join(
            self.changed_polls, "pub_key", "left_semi"
        )
        return union_all(
            [
                self.feed_errors(),
                self.link_errors(),
                stories.build_story_errors(self.records, ITEM_ORDER),
                stories.build_category_errors(active_publishers),
            ]
        )

    def unrouted(self) -> DataFrame:
        """Return error rows for items that are neither single-phase stories nor multi-phase entries."""
        unrouted_items = self.items.where(
            (col("route") != registry.SINGLE) & ~col("is_entry")
        )
        reason = when(col("route") == registry.MULTI, "no_mapping").otherwise(
            "unknown_phase"
        )
        return build_error_rows(
            unrouted_items, "feed_reader", reason, [*ITEM_ORDER, "pub_key"], "item_xml"
        )

    def feed_writes(self) -> DataFrame:
        """Return state rows with the latest digest of each changed feed."""
        return feeds.digest_writes(self.changed_polls)

    def state_writes(self) -> DataFrame:
        """Return state rows for the feed, entry and story gates."""
        story_feeds = stories.aggregate_story_feeds(
            self.stories, self.publishers, ITEM_ORDER
        )
        # An entry and its story may share a key and both write the title; the story's write is ordered last.
        stages = [
            entries.build_entry_writes(self.linked_stories),
            stories.build_story_writes(story_feeds, "feed_polls", "poll_id"),
        ]
        writes = union_all(
            df.withColumn("stage", lit(i)) for i, df in enumerate(stages)
        )
        latest_writes = last_per_key(writes, FIELD_KEY, ["write_id", "stage"])
        return self.feed_writes().unionByName(latest_writes.drop("stage"))


def run_item_ingest(inputs: InputTables, store: TableStore) -> None:
    """Ingest unprocessed polls and append the items of changed feeds to the item table."""
    polls = tables.SPLIT_POLLS.untaken(store, inputs.feed_polls)
    if polls is None:
        return
    with scratch_scope(inputs.spark):
        ingest = Ingest(inputs, polls, tables.load_state(store))
        store.commit(
            {
                tables.ITEMS: feeds.with_item_guid(ingest.changed_items),
                tables.ERRORS: ingest.feed_errors(),
                tables.STATE: ingest.feed_writes(),
                **tables.SPLIT_POLLS.entry(ingest.poll_index),
            }
        )


def run_story_ingest(
    inputs: InputTables,
    store: TableStore,
    polls: DataFrame | None = None,
    feed_types: FeedTypes = BUILT_IN,
    *,
    keep_loads: bool = False,
    ingest_type: type[Ingest] = Ingest,
) -> None:
    """Ingest unprocessed polls and append new and changed stories to the story table.

    Args:
        polls: the candidate polls. Defaults to all landed polls.
        keep_loads: also append each loaded entry, with its joined documents, to ``LOADS``.
        ingest_type: the class that reads the polls. Use ``DownloadIngest`` for raw files.
    """
    polls = tables.INGESTED_POLLS.untaken(
        store, inputs.feed_polls if polls is None else polls
    )
    if polls is None:
        return
    with scratch_scope(inputs.spark):
        ingest = ingest_type(
            inputs, polls, tables.load_state(store), feed_types=feed_types
        )
        batch = {
            tables.STORIES: ingest.stories,
            tables.ERRORS: ingest.errors(),
            tables.UNROUTED: ingest.unrouted(),
            tables.STATE: ingest.state_writes(),
            **tables.INGESTED_POLLS.entry(ingest.poll_index),
        }
        if keep_loads:
            batch[tables.LOADS] = ingest.loads.select(
                *ITEM_ORDER, *_ENTRY_COLUMNS, "document"
            )
        store.commit(batch)
