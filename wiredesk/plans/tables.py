"""Table definitions shared across jobs, and helpers for the state table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wiredesk.operators.state import (
    FIELD_KEY,
    State,
    key_space_partition,
    filter_unapplied_writes,
)
from wiredesk.sources.ledger import ProcessedIdTracker
from wiredesk.sources.scratch import scratch_scope
from wiredesk.sources.store import BATCH_COLUMN, TableStore, Table

ITEMS = Table("items")
STORIES = Table("stories")
POSTS = Table("posts")
LOADS = Table("loads")
OUTBOX = Table("outbox", clustered=True)
ERRORS = Table("errors")
UNROUTED = Table("unrouted")
ERROR_LOG = Table(
    "error_log",
    columns="failure_id bigint, error_key string, log_date date, log_text string",
    daily=True,
)
REFUSAL_LOG = Table(
    "refusal_log",
    columns="""
        request_id bigint, log_date date, refused_at timestamp_ntz, kind string, site_name string,
        endpoint string, delivered_key string, content_key string, feed_key string, http_code int,
        reason string""",
    daily=True,
)
STATE = Table(
    "fields",
    keys=FIELD_KEY,
    columns="""
        state_key string, field_name string, field_value string, written_by string,
        write_id bigint""",
    bucketed=True,
    space=key_space_partition,
)

_PROCESSED_POLLS = ProcessedIdTracker("taken_polls", "poll_id", holds_xml=True)
GATED_POLLS = _PROCESSED_POLLS.by("feed_gate")
SPLIT_POLLS = _PROCESSED_POLLS.by("item_ingest")
DOWNLOADED_POLLS = _PROCESSED_POLLS.by("download_ingest")
INGESTED_POLLS = _PROCESSED_POLLS.by("story_ingest")
DELIVERED_POLLS = _PROCESSED_POLLS.by("delivery")
RETRY_LOOP_POLLS = _PROCESSED_POLLS.by("retry_loop")
_PROCESSED_STORIES = ProcessedIdTracker("taken_stories", "arrival_id", holds_xml=True)
PAIRED_STORIES = _PROCESSED_STORIES.by("fan_out")
DELIVERED_STORIES = _PROCESSED_STORIES.by("delivery")
PROCESSED_SIGHTINGS = ProcessedIdTracker("taken_sightings", "sighting_id")
LOGGED_FAILURES = ProcessedIdTracker("logged_failures", "failure_id")
APPLIED_FAILURES = ProcessedIdTracker("applied_failures", "failure_id")
REQUEUED_FAILURES = ProcessedIdTracker("requeued_failures", "failure_id")
REQUEUED_POSTS = ProcessedIdTracker("requeued_posts", "request_id")
RECORDED_REQUESTS = ProcessedIdTracker("recorded_requests", "request_id")
RECORDED_REPLIES = ProcessedIdTracker(
    "recorded_replies", "request_id", per=("attempt",)
)
UNMATCHED_REPLIES = ProcessedIdTracker("stray_replies", "request_id", per=("attempt",))
REPORTED_REQUESTS = ProcessedIdTracker(
    "reported_requests", "request_id", per=("outcome",)
)
FOLLOWED_UP_UPLOADS = ProcessedIdTracker("followed_uploads", "request_id")
LOGGED_REFUSALS = ProcessedIdTracker("logged_refusals", "request_id")
RESENT_REQUESTS = ProcessedIdTracker("resent_requests", "request_id")


def load_state(store: TableStore) -> State | None:
    """Load the state as of the store's latest batch, or return None if none has been saved."""
    return (
        State(store.versions(STATE), BATCH_COLUMN, store.buckets)
        if store.has(STATE)
        else None
    )


def load_required_state(store: TableStore) -> State:
    """Like ``load_state``, but raise if there is none. For jobs that only repair existing state."""
    state = load_state(store)
    if state is None:
        raise ValueError(f"{store.state.path} holds no state to recover")
    return state


def merge_journal(store: TableStore, state_writes: DataFrame) -> None:
    """Merge journal rows into the store's state. The merge is idempotent and order-independent."""
    writes = State.from_journal(state_writes).versions
    with scratch_scope(store.spark):
        store.commit(
            {STATE: filter_unapplied_writes(writes, load_state(store), "state_writes")}
        )


def restore_state(store: TableStore, state_writes: DataFrame) -> State:
    """Load the store's state, first rebuilding it from the journal if it does not exist."""
    if not store.has(STATE):
        merge_journal(store, state_writes)
    return load_state(store)
