"""Queries that maintain, read and repair the key-field state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wiredesk.functions import keys
from wiredesk.operators import key_filter, state, stories
from wiredesk.operators.gates import passes_gate
from wiredesk.operators.state import State
from wiredesk.plans import feedback, tables
from wiredesk.plans.arrivals import ARRIVAL_ORDER, Arrivals
from wiredesk.plans.repair import repair_deliveries
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables, split_by_id_range

KEY_FILTER = Table("key_filter")


def state_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Merge the journal into the state table in ``runs`` batches. The last write wins per field."""
    store = TableStore.at(spark, output_dir)
    for writes in split_by_id_range(
        InputTables(spark, data_dir).state_writes, "write_id", runs
    ):
        tables.merge_journal(store, writes)
    fields = tables.load_state(store).fields()
    key_space = keys.key_space("state_key").alias("key_space")
    return fields.select(
        "state_key", "field_name", key_space, "field_value", "write_id"
    )


def delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per delivered story, with its categories and images."""
    return state.build_delivered_records(
        State.from_journal(InputTables(spark, data_dir).state_writes)
    )


def stored_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each incoming story is in the stored state and has changed (dry run)."""
    inputs = InputTables(spark, data_dir)
    stored_state = State.from_journal(inputs.state_writes)
    return state.compare_with_state(Arrivals(inputs).readable(), stored_state).select(
        "arrival_id",
        "content_key",
        "status",
        "old_md5",
        "stored_title",
        "stored_view_uri",
    )


def story_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each story's latest title and the source categories and feeds of its versions."""
    arrivals = Arrivals(InputTables(spark, data_dir), ["title", "view_uri"])
    changed = arrivals.gated.where(passes_gate())
    attributed = materialize(
        stories.aggregate_story_feeds(changed, arrivals.publishers, ARRIVAL_ORDER)
    )
    writes = stories.build_story_writes(attributed, "story_docs", "arrival_id")
    errors = stories.build_category_errors(arrivals.publishers)
    TableStore.at(spark, output_dir).commit(
        {tables.STATE: writes, tables.ERRORS: errors}
    )
    return attributed.select("content_key", "story_md5", "title", "feeds")


def known_key_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored content keys and check incoming stories against it."""
    inputs = InputTables(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    existing = (
        State.from_journal(inputs.state_writes)
        .under("content:")
        .records("key", md5="md5")
    )
    store.commit(
        {
            KEY_FILTER: key_filter.build_bloom_filter(
                materialize(existing.select("key")), "key"
            )
        }
    )
    stories_by_key = Arrivals(inputs).readable().groupBy("content_key")
    story_counts = stories_by_key.agg(count("*").alias("story_count"))
    return key_filter.probe_bloom_filter(
        story_counts, "content_key", store.read_last(KEY_FILTER)
    )


def error_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append failures that are not yet logged to the daily error log and return the log."""
    store = TableStore.at(spark, output_dir)
    feedback.log_failures(InputTables(spark, data_dir).failures, store)
    return store.read(tables.ERROR_LOG).select(
        "failure_id", "error_key", "log_date", "log_text"
    )


def failure_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log failures and reset the affected digests to trigger a retry on the next poll."""
    inputs = InputTables(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    tables.restore_state(store, inputs.state_writes)
    return feedback.recover_failures(inputs.failures, store)


def refused_post_requeue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the state so that posts rejected by a site are redelivered on the next poll."""
    inputs = InputTables(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    tables.restore_state(store, inputs.state_writes)
    return feedback.requeue_refused(inputs, store)


def failed_post_requeue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the state so that posts with a worker failure are redelivered on the next poll."""
    inputs = InputTables(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    tables.restore_state(store, inputs.state_writes)
    return feedback.requeue_failed(inputs, store)


def delivery_state_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore or correct delivery records using the story keys stored on each site's posts."""
    inputs = InputTables(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    tables.restore_state(store, inputs.state_writes)
    return repair_deliveries(inputs, store)
