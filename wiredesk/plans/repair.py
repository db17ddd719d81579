"""Rebuild missing or incorrect delivery records from the story keys stored on site posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import null_to_empty
from wiredesk.operators import replies
from wiredesk.operators.errors import build_error_rows
from wiredesk.operators.joins import lookup_join
from wiredesk.operators.state import State, build_field_writes, get_stored_records
from wiredesk.plans import tables
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables, repartition_small_scan

RESTORED = "restored"
CORRECTED = "corrected"
CONFIRMED = "confirmed"


def repair_deliveries(inputs: InputTables, store: TableStore) -> DataFrame:
    """Reconcile delivery records with the live posts that reference them, and return a report.

    Read-backs that are not valid posts go to the error table, and posts without a usable key go
    to the unrouted table. Records that no post references are left unchanged.
    """
    readbacks = materialize(
        replies.parse_site_posts(repartition_small_scan(inputs.site_posts, "read_id"))
    )
    live_posts = materialize(replies.get_latest_site_posts(readbacks))
    has_record_key = keys.delivery_key_kind("delivered_key").eqNullSafe("record")
    report = materialize(
        _choose_posts(
            live_posts.where(has_record_key), tables.load_required_state(store)
        )
    )
    writes = build_field_writes(
        report.where(col("action") != CONFIRMED),
        "delivered_key",
        {"id": "post_id", "location": "post_location", "title": "title"},
        log="site_posts",
        write_id="read_id",
    )
    unkeyed_posts = live_posts.where(~has_record_key)
    id_columns = ["read_id", "post_location"]
    store.commit(
        {
            tables.STATE: writes,
            tables.ERRORS: replies.build_site_post_errors(readbacks),
            tables.UNROUTED: build_error_rows(
                unkeyed_posts, "readback", lit("no_key"), id_columns, "delivered_key"
            ),
        }
    )
    return report.drop("read_id")


def _choose_posts(live_posts: DataFrame, state: State) -> DataFrame:
    """Select one post per key: the recorded post if it is live, otherwise the first by location."""
    stored = get_stored_records(
        state, live_posts, "delivered_key", old_post_id="id", old_location="location"
    )
    is_recorded = col("post_location").eqNullSafe(col("old_location"))
    post = struct("post_id", "post_location", "title", "read_id")
    selected = (
        lookup_join(live_posts, stored, ["delivered_key"])
        .groupBy("delivered_key", "old_post_id", "old_location")
        .agg(
            min_by(post, struct(~is_recorded, "post_location")).alias("post"),
            sort_array(collect_list("post_location")).alias("locations"),
        )
        .select("*", "post.*")
    )
    return selected.select(
        "delivered_key",
        when(null_to_empty("old_post_id") == "", RESTORED)
        .when(is_recorded & (col("old_post_id") == col("post_id")), CONFIRMED)
        .otherwise(CORRECTED)
        .alias("action"),
        "post.*",
        "old_post_id",
        "old_location",
        array_remove("locations", col("post_location")).alias("surplus_locations"),
    )
