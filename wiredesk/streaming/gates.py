"""Streaming queries for the change detection filters and the full delivery job.

Each micro-batch runs the batch operators, initialized from the store's state table. Spark's keyed
state store would send all rows of a hot key to one task and allows only one such filter per query.
With a state table, hot keys can be split across tasks, filters can be chained, and the state is
available to failure recovery and audits. Tracking processed IDs drops late duplicates and makes
batch replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wiredesk.operators import gates
from wiredesk.operators.joins import broadcast_or_bloom_join, last_per_key
from wiredesk.operators.state import State, build_field_writes, get_stored_records
from wiredesk.plans import tables
from wiredesk.plans.arrivals import Arrivals
from wiredesk.plans.delivery import Delivery, FeedDelivery
from wiredesk.plans.ingest import Ingest
from wiredesk.sources.ledger import ProcessedIdTracker
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables
from wiredesk.streaming.runner import Pace, read_landing, start

CHANGED_POLLS = Table("changed_polls")
STORY_PAIRS = Table("story_pairs")
ACCEPTED_SIGHTINGS = Table("passed_sightings")

BatchOutputs = dict[Table, DataFrame]


def start_feed_delivery(
    job: FeedDelivery, landing_dir: str, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Run the full delivery job on incoming polls.

    Reference table errors are reported in the first batch.
    """
    polls_df = read_landing(job.inputs.spark, landing_dir, "feed_polls", trigger_config)

    def process_batch(batch_df: DataFrame) -> None:
        job.run(batch_df, check_registries=job.store.last_batch == 0)

    return start(polls_df, job.store, process_batch, trigger_config)


def start_feed_change_filter(
    inputs: InputTables,
    landing_dir: str,
    store: TableStore,
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Append polls whose feed has changed to ``CHANGED_POLLS``.

    Each row holds the full poll plus its change detection result, so the table can serve as
    another job's landing directory.
    """

    def build_outputs(polls_df: DataFrame, state: State | None) -> BatchOutputs:
        ingest = Ingest(inputs, polls_df, state)
        changes_df = ingest.changed_polls.select(
            "poll_id", "feed_key", "digest", "status", "item_count"
        )
        return {
            CHANGED_POLLS: broadcast_or_bloom_join(
                changes_df, polls_df, "poll_id"
            ).dropDuplicates(["poll_id"]),
            tables.ERRORS: ingest.feed_errors(),
            tables.STATE: ingest.feed_writes(),
            **tables.GATED_POLLS.entry(ingest.poll_index),
        }

    polls_df = read_landing(store.spark, landing_dir, "feed_polls", trigger_config)
    return _start_filter_stream(
        polls_df, store, tables.GATED_POLLS, build_outputs, trigger_config
    )


def start_story_fanout(
    inputs: InputTables,
    landing_dir: str,
    store: TableStore,
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Append each new or changed story, once per subscription, to ``STORY_PAIRS``."""

    def build_outputs(story_docs_df: DataFrame, state: State | None) -> BatchOutputs:
        arrivals = Arrivals(inputs, state=state, story_docs=story_docs_df)
        pairs_df = Delivery.of_arrivals(arrivals).pairs
        return {
            STORY_PAIRS: pairs_df.select(
                "arrival_id",
                "sub_key",
                "feed_key",
                "content_key",
                "delivered_key",
                "status",
            ),
            tables.ERRORS: arrivals.errors(),
            tables.STATE: arrivals.digest_writes(),
            **tables.PAIRED_STORIES.entry(arrivals.records),
        }

    story_docs_df = read_landing(store.spark, landing_dir, "story_docs", trigger_config)
    return _start_filter_stream(
        story_docs_df, store, tables.PAIRED_STORIES, build_outputs, trigger_config
    )


def start_content_filter(
    landing_dir: str, store: TableStore, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Append sightings with new or changed content to ``ACCEPTED_SIGHTINGS``, honoring resets."""

    def build_outputs(sightings_df: DataFrame, state: State | None) -> BatchOutputs:
        content_df = gates.select_content_sightings(sightings_df, with_resets=True)
        stored_df = get_stored_records(state, content_df, "gate_key", seen_value="md5")
        classified_df = gates.content_gate(
            content_df,
            "gate_key",
            ["sighting_id"],
            "seen_value",
            stored=stored_df,
            distinct=True,
        )
        latest_df = last_per_key(content_df, ["gate_key"], ["sighting_id"])
        return {
            ACCEPTED_SIGHTINGS: classified_df.where(
                gates.passes_gate() & ~col("is_reset")
            ).drop("is_reset"),
            tables.STATE: _build_filter_state_writes(latest_df, "md5", "seen_value"),
            **tables.PROCESSED_SIGHTINGS.entry(sightings_df),
        }

    sightings_df = read_landing(store.spark, landing_dir, "sightings", trigger_config)
    return _start_filter_stream(
        sightings_df, store, tables.PROCESSED_SIGHTINGS, build_outputs, trigger_config
    )


def start_sequence_filter(
    landing_dir: str, store: TableStore, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Append sightings with their key's highest sequence number so far to ``ACCEPTED_SIGHTINGS``."""

    def build_outputs(sightings_df: DataFrame, state: State | None) -> BatchOutputs:
        sequence_df = gates.select_sequence_sightings(sightings_df)
        stored_df = get_stored_records(
            state, sequence_df, "gate_key", sequence_no="sequence"
        )
        if stored_df is not None:
            stored_df = stored_df.withColumn(
                "sequence_no", col("sequence_no").try_cast("int")
            )
        accepted_df = gates.sequence_gate(
            sequence_df,
            "gate_key",
            ["sighting_id"],
            "sequence_no",
            stored=stored_df,
            distinct=True,
        ).where(gates.passes_gate())
        latest_df = last_per_key(accepted_df, ["gate_key"], ["sighting_id"])
        return {
            ACCEPTED_SIGHTINGS: accepted_df,
            tables.STATE: _build_filter_state_writes(
                latest_df, "sequence", "sequence_no"
            ),
            **tables.PROCESSED_SIGHTINGS.entry(sightings_df),
        }

    sightings_df = read_landing(store.spark, landing_dir, "sightings", trigger_config)
    return _start_filter_stream(
        sightings_df, store, tables.PROCESSED_SIGHTINGS, build_outputs, trigger_config
    )


def _start_filter_stream(
    stream_df: DataFrame,
    store: TableStore,
    id_tracker: ProcessedIdTracker,
    build_outputs: Callable[[DataFrame, State | None], BatchOutputs],
    trigger_config: Pace,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame) -> None:
        unprocessed_df = id_tracker.untaken(store, batch_df)
        if unprocessed_df is not None:
            store.commit(build_outputs(unprocessed_df, tables.load_state(store)))

    return start(stream_df, store, process_batch, trigger_config)


def _build_filter_state_writes(
    latest_df: DataFrame, field_name: str, value_column: str
) -> DataFrame:
    return build_field_writes(
        latest_df,
        "gate_key",
        {field_name: value_column},
        log="sightings",
        write_id="sighting_id",
    )
