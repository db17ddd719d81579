"""Change detection over sightings and stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiredesk.operators import gates
from wiredesk.operators.errors import build_error_rows
from wiredesk.plans import tables
from wiredesk.plans.arrivals import Arrivals
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables


def content_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each digest as new, updated or unchanged against the previous one for its key."""
    sightings = gates.select_content_sightings(
        InputTables(spark, data_dir).sightings
    ).drop("is_reset")
    return gates.content_gate(
        sightings, "gate_key", ["sighting_id"], "seen_value", distinct=True
    )


def sequence_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sequence number exceeds the high-water mark for its key."""
    sightings = gates.select_sequence_sightings(InputTables(spark, data_dir).sightings)
    classified = gates.sequence_gate(
        sightings, "gate_key", ["sighting_id"], "sequence_no", distinct=True
    )
    return classified.withColumnRenamed("old_number", "old_sequence_no")


def gate_with_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect content changes, treating a key's next sighting after a failure reset as changed."""
    return gates.detect_changes_with_resets(InputTables(spark, data_dir).sightings)


def gate_by_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect changes by each row's mode, log errors, and return counts and final state per key."""
    classified = materialize(gates.gate_by_mode(InputTables(spark, data_dir).sightings))
    invalid = classified.where(col("status") == gates.ERROR)
    errors = build_error_rows(
        invalid, "gate", "reason", ["sighting_id", "gate_key"], "seen_value"
    )
    TableStore.at(spark, output_dir).commit({tables.ERRORS: errors})
    return gates.summarize_gates(classified)


def story_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each story as new, updated or unchanged across all feeds of its source type."""
    classified = Arrivals(InputTables(spark, data_dir)).gated
    return classified.select(
        "arrival_id", "pub_key", "content_key", "story_md5", "old_md5", "status"
    )
