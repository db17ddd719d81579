"""Change detection gates that classify each row as ``new``, ``updated`` or ``same`` for its key.

A gate is equivalent to processing a key's rows in order with a single state value. That state is
always a running aggregate of the preceding rows, so gates are computed with
``with_running_aggregates`` and likewise require an input that is cheap to read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lower, max_by, when

from wiredesk.functions.columns import ColumnOrName, as_column, null_to_empty
from wiredesk.functions.text import equals_ignoring_case, to_int
from wiredesk.operators.ordered import running_max, latest, with_running_aggregates

NEW = "new"
UPDATED = "updated"
SAME = "same"
ERROR = "error"

# Sentinel that replaces the digest after a failure. It matches no digest, so the next one passes.
RESET_VALUE = ""


def passes_gate() -> Column:
    """Return whether a row's ``status`` is ``new`` or ``updated``."""
    return col("status").isin(NEW, UPDATED)


def content_status(value: ColumnOrName, old_value: ColumnOrName) -> Column:
    """Return the change status: any difference is an update, and a null value has a null status."""
    value = as_column(value)
    old_value = as_column(old_value)
    return (
        when(value.isNull(), None)
        .when(old_value.isNull(), NEW)
        .when(value != old_value, UPDATED)
        .otherwise(SAME)
    )


def sequence_status(number: ColumnOrName, old_number: ColumnOrName) -> Column:
    """Return the change status: only a higher sequence number is an update; null is an error."""
    number = as_column(number)
    old_number = as_column(old_number)
    return (
        when(number.isNull(), ERROR)
        .when(old_number.isNull(), NEW)
        .when(number > old_number, UPDATED)
        .otherwise(SAME)
    )


def content_gate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    *,
    stored: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``old_value`` (``''`` if absent) and ``status``, tracking the latest value per key.

    Args:
        stored: state from previous runs, with ``key`` and ``value_column``.
        distinct: deduplicate the input rows.
    """
    aggregates = {"old_value": latest(value_column)}
    return with_running_aggregates(
        df, [key], order_by, aggregates, start=stored, distinct=distinct
    ).withColumns(
        {
            "status": content_status(value_column, "old_value"),
            "old_value": null_to_empty("old_value"),
        }
    )


def sequence_gate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sequence_column: str,
    *,
    stored: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``old_number`` and ``status``, tracking the highest sequence number per key.

    Late and duplicate versions do not pass. See ``content_gate`` for the arguments.
    """
    aggregates = {"old_number": running_max(sequence_column)}
    with_state = with_running_aggregates(
        df, [key], order_by, aggregates, start=stored, distinct=distinct
    )
    return with_state.withColumn(
        "status", sequence_status(sequence_column, "old_number")
    )


def select_content_sightings(
    sightings: DataFrame, *, with_resets: bool = False
) -> DataFrame:
    """Select sightings for content comparison. Resets, if included, take ``RESET_VALUE``."""
    is_reset = col("kind") == "reset"
    is_content_sighting = _is_seen_in_mode("content") & isnotnull("seen_value")
    return sightings.where(
        is_content_sighting | is_reset if with_resets else is_content_sighting
    ).select(
        "sighting_id",
        "gate_key",
        when(is_reset, RESET_VALUE).otherwise(col("seen_value")).alias("seen_value"),
        is_reset.alias("is_reset"),
    )


def select_sequence_sightings(sightings: DataFrame) -> DataFrame:
    """Select sightings for sequence comparison; ``sequence_no`` is null for non-integer values."""
    return sightings.where(_is_seen_in_mode("int")).select(
        "sighting_id", "gate_key", to_int("seen_value").alias("sequence_no")
    )


def detect_changes_with_resets(sightings: DataFrame) -> DataFrame:
    """Detect content changes across sightings and resets; ``after_reset`` flags the retries."""
    with_state = with_running_aggregates(
        select_content_sightings(sightings, with_resets=True),
        ["gate_key"],
        ["sighting_id"],
        {"old_value": latest("seen_value"), "after_reset": latest("is_reset")},
        distinct=True,
    )
    return with_state.where(~col("is_reset")).select(
        "sighting_id",
        "gate_key",
        null_to_empty("old_value").alias("old_value"),
        content_status("seen_value", "old_value").alias("status"),
        col("after_reset").eqNullSafe(True).alias("after_reset"),
    )


def gate_by_mode(sightings: DataFrame) -> DataFrame:
    """Classify each sighting using its ``gate_mode``, with separate state per key and mode.

    For an unknown mode, the first value passes and all later ones are errors. Rows with status
    ``error`` have a ``reason``.
    """
    normalized_mode = lower("compare_mode")
    seen = sightings.where(col("kind") == "seen").select(
        "sighting_id",
        "gate_key",
        when(normalized_mode.isin("content", "int"), normalized_mode)
        .otherwise("unknown")
        .alias("gate_mode"),
        "seen_value",
        when(normalized_mode == "int", to_int("seen_value")).alias("number"),
    )
    aggregates = {
        "old_value": latest("seen_value"),
        "old_number": running_max("number"),
    }
    with_state = with_running_aggregates(
        seen, ["gate_key", "gate_mode"], ["sighting_id"], aggregates, distinct=True
    )

    mode = col("gate_mode")
    reason = (
        when(isnull("seen_value"), "no_value")
        .when((mode == "int") & isnull("number"), "not_an_integer")
        .when((mode == "unknown") & isnotnull("old_value"), "unknown_mode")
    )
    status = (
        when(reason.isNotNull(), ERROR)
        .when(mode == "int", sequence_status("number", "old_number"))
        .otherwise(content_status("seen_value", "old_value"))
    )
    return with_state.withColumns({"status": status, "reason": reason}).drop(
        "number", *aggregates
    )


def summarize_gates(classified: DataFrame) -> DataFrame:
    """Aggregate ``gate_by_mode`` output into counts and final state per key and mode."""
    return classified.groupBy("gate_key", "gate_mode").agg(
        count_if(passes_gate()).alias("passed_count"),
        count_if(col("status") == SAME).alias("same_count"),
        count_if(col("status") == ERROR).alias("error_count"),
        max_by("seen_value", when(passes_gate(), col("sighting_id"))).alias(
            "stored_value"
        ),
    )


def _is_seen_in_mode(mode: str) -> Column:
    return (col("kind") == "seen") & equals_ignoring_case("compare_mode", mode)
