"""Ingest individual story documents that have already been extracted from their feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiredesk.mappings import BUILT_IN, FeedTypes
from wiredesk.operators import stories
from wiredesk.operators.gates import passes_gate
from wiredesk.operators.joins import last_per_key
from wiredesk.operators.registry import filter_usable_publishers
from wiredesk.operators.state import State, build_field_writes, get_stored_records
from wiredesk.sources.scratch import materialize
from wiredesk.sources.tables import InputTables, repartition_small_scan

ARRIVAL_ORDER = ("arrival_id",)

_POST_CONTENT_COLUMNS = ("post_date", "post_title", "content", "excerpt", "images")


@dataclass(frozen=True)
class Arrivals:
    """Pipeline stages for ingesting incoming stories, each computed lazily on first access.

    Attributes:
        columns: the story and post columns to map, in addition to guid, key and digest.
        state: the state from previous batches; if None, every story starts as new.
        story_docs: the story documents to process; defaults to all of those in ``inputs``.
    """

    inputs: InputTables
    columns: Sequence[str] = ()
    state: State | None = None
    feed_types: FeedTypes = field(default_factory=lambda: BUILT_IN)
    story_docs: DataFrame | None = None

    @cached_property
    def publishers(self) -> DataFrame:
        """The usable publishers."""
        return filter_usable_publishers(self.inputs.publishers)

    @cached_property
    def records(self) -> DataFrame:
        """The deduplicated output of ``stories.parse_stories``, including parse failures."""
        return materialize(self._read(self.publishers, "left"))

    @cached_property
    def gated(self) -> DataFrame:
        """The successfully parsed stories, with their change detection status."""
        stored = get_stored_records(
            self.state, self.records, "content_key", story_md5="md5"
        )
        return stories.detect_story_changes(self.records, ARRIVAL_ORDER, stored)

    @cached_property
    def changed(self) -> DataFrame:
        """The new and changed stories, without the content columns, which remain in ``records``."""
        return materialize(
            self.gated.where(passes_gate()).drop("old_md5", *_POST_CONTENT_COLUMNS)
        )

    def readable(self) -> DataFrame:
        """Return the successfully parsed stories for one-time use, without materializing them."""
        supported_publishers = self.publishers.where(
            col("feed_type").isin(*self.feed_types)
        )
        return stories.readable(self._read(supported_publishers, "inner"))

    def errors(self) -> DataFrame:
        """Build error rows for stories that could not be parsed."""
        return stories.build_story_errors(self.records, ARRIVAL_ORDER)

    def digest_writes(self) -> DataFrame:
        """Build state rows with the latest digest of each changed story."""
        versions = self.changed.select("content_key", "arrival_id", "story_md5")
        latest = last_per_key(versions, ["content_key"], ARRIVAL_ORDER)
        fields = {"md5": "story_md5"}
        return build_field_writes(
            latest, "content_key", fields, log="story_docs", write_id="arrival_id"
        )

    def _read(self, publishers: DataFrame, how: str) -> DataFrame:
        story_docs = self.story_docs
        if story_docs is None:
            story_docs = repartition_small_scan(self.inputs.story_docs, "arrival_id")
        texts = stories.prepare_story_texts(story_docs, publishers, how)
        records = stories.parse_stories(texts, self.columns, self.feed_types)
        arrival_columns = ["arrival_id", "pub_key", "received_at", "feed_type"]
        projected = records.select(
            *arrival_columns, *stories.RECORD_COLUMNS, *self.columns
        )
        return projected.dropDuplicates(["arrival_id"])
