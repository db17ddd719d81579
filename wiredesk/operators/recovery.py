"""State changes that let failed work pass the gates again and be reprocessed.

A change is a row of ``state_key``, ``field_name``, ``old_value`` and ``new_value``. The old value
is null for an insert, and the new value is null for a delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import null
from wiredesk.operators.gates import RESET_VALUE
from wiredesk.operators.joins import lookup_join
from wiredesk.operators.state import FIELD_KEY, State, get_stored_records

# A failure in a feed stage requires rereading the feed; one in a story stage also resets the story.
FEED_STAGES = ("feed_reader", "single_phase", "multi_phase")
STORY_STAGES = ("story_reader", "subscriber")
DELIVERY_STAGE = "delivery"


def build_failure_changes(failures: DataFrame, state: State) -> DataFrame:
    """Build changes that reset the digests of the feed, story and delivery each failure affects.

    A failed delivery resets only existing digests, and also deletes the story's field that is
    named after the subscription.
    """
    stage = col("stage")
    is_delivery_failure = stage == DELIVERY_STAGE

    def reset_digest(key: str, *stages: str) -> Column:
        affected_key = when(stage.isin(*stages, DELIVERY_STAGE), col(key))
        return _field_action(affected_key, lit("md5"), creates=~is_delivery_failure)

    actions = [
        reset_digest("feed_key", *FEED_STAGES, *STORY_STAGES),
        reset_digest("content_key", *STORY_STAGES),
        reset_digest("delivered_key"),
        _field_action(
            when(is_delivery_failure, col("content_key")), col("sub_key"), removes=True
        ),
    ]
    return _resolve_field_changes(failures, actions, state)


def build_requeue_changes(failed_requests: DataFrame, state: State) -> DataFrame:
    """Build changes that roll back undelivered posts and reset their upstream gates.

    A post is marked as delivered once it is planned. For each failed request whose delivery has no
    stored post id, that marker and its categories are deleted. The digests of its feed and story
    are reset, as is the update marker of the entry that linked to the story.
    """
    posted = get_stored_records(state, failed_requests, "delivered_key", id="id").where(
        col("id") != ""
    )
    unposted = lookup_join(failed_requests, posted, ["delivered_key"], "left_anti")
    entries = get_stored_records(
        state, failed_requests, "content_key", entry_key="entryKey"
    )
    reset_actions = [
        _field_action(col("feed_key"), lit("md5")),
        _field_action(col("entry_key"), lit("updateTest")),
        _field_action(col("content_key"), lit("md5")),
    ]
    resets = _resolve_field_changes(
        lookup_join(unposted, entries, ["content_key"]), reset_actions, state
    )

    markers = state.under("delivered:").versions.withColumn(
        "parent", keys.parent_delivery_key("state_key")
    )
    parent_keys = unposted.select(col("delivered_key").alias("parent")).distinct()
    planned_fields = State(
        lookup_join(markers, parent_keys, ["parent"], "left_semi"), state.version
    ).fields()
    deletes = planned_fields.select(*FIELD_KEY, col("field_value").alias("old_value"))
    return resets.unionByName(deletes, allowMissingColumns=True)


def build_change_writes(changes: DataFrame, source_table: str) -> DataFrame:
    """Convert changes to state rows, attributed to the input table ``source_table``."""
    return changes.select(
        *FIELD_KEY,
        col("new_value").alias("field_value"),
        lit(source_table).alias("written_by"),
        null("long").alias("write_id"),
    )


def _field_action(
    key: Column, field: Column, *, creates: Column | bool = False, removes: bool = False
) -> Column:
    """Build an action to reset an existing field; ``creates`` upserts and ``removes`` deletes."""
    return struct(
        key.alias("state_key"),
        field.alias("field_name"),
        lit(creates).alias("creates"),
        lit(removes).alias("removes"),
    )


def _resolve_field_changes(
    failures: DataFrame, actions: list[Column], state: State
) -> DataFrame:
    """Aggregate the actions per field, then join them to the state to compute the changes."""
    affected = failures.select(inline(array(*actions))).dropna(subset=list(FIELD_KEY))
    field_actions = affected.groupBy(*FIELD_KEY).agg(
        bool_or("creates").alias("creates"), bool_or("removes").alias("removes")
    )
    stored = state.for_keys(affected, "state_key").fields()
    is_reset = ~col("removes") & (col("creates") | isnotnull("field_value"))
    return (
        field_actions.join(stored, list(FIELD_KEY), "left")
        .select(
            *FIELD_KEY,
            col("field_value").alias("old_value"),
            when(is_reset, RESET_VALUE).alias("new_value"),
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )
