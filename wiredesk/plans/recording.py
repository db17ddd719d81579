"""Apply site replies to the saved state.

``record_replies`` is the scheduled job. The other functions each run one of its steps over the full
logs. They share its processed-id trackers, so nothing is planned or reported twice in one store.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from wiredesk.functions.columns import to_utc_ntz
from wiredesk.operators import errors, followups, replies
from wiredesk.operators.joins import broadcast_or_bloom_join, union_all
from wiredesk.operators.key_filter import bloom_prefilter
from wiredesk.operators.state import filter_unapplied_writes
from wiredesk.plans import tables
from wiredesk.sources.scratch import run_concurrently, materialize, scratch_scope
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables, repartition_small_scan

_ID_COLUMN = "request_id"

_TableWrites = dict[Table, DataFrame]


def load_request_outcomes(inputs: InputTables, kind: str | None = None) -> DataFrame:
    """Return the logged requests with their outcomes, optionally filtered by ``kind``."""
    requests = (
        inputs.site_requests.where(col("kind") == kind)
        if kind
        else inputs.site_requests
    )
    return replies.request_outcomes(
        requests, repartition_small_scan(inputs.site_replies, _ID_COLUMN)
    )


def record_replies(
    inputs: InputTables, store: TableStore, until: datetime | None = None
) -> None:
    """Record accepted requests, plan their follow-ups and log refusals.

    Runs are incremental: only requests that are new or have a new reply are evaluated, each against
    all of its replies. A request and its attempts may therefore arrive in any order and any number
    of runs apart. If a site accepts both attempts, the first one recorded is kept. All results are
    committed as one batch, and a run with no new data commits nothing.

    Args:
        until: cutoff time in UTC. Later requests and replies are deferred to a future run.
    """
    request_log, reply_log = inputs.site_requests, inputs.site_replies
    if until:
        request_log = request_log.where(col("sent_at") <= to_utc_ntz(until))
        reply_log = reply_log.where(col("replied_at") <= to_utc_ntz(until))
    logs = {tables.RECORDED_REQUESTS: request_log, tables.RECORDED_REPLIES: reply_log}

    with scratch_scope(inputs.spark):
        lookups = (
            partial(tracker.untaken, store, log) for tracker, log in logs.items()
        )
        unprocessed = zip(logs, run_concurrently(inputs.spark, *lookups))
        new_rows = {tracker: df for tracker, df in unprocessed if df is not None}
        if not new_rows:
            return
        ids = materialize(
            union_all(df.select(_ID_COLUMN) for df in new_rows.values()).distinct()
        )
        reply_log = repartition_small_scan(reply_log, _ID_COLUMN)
        if store.has(tables.RECORDED_REQUESTS.table):
            request_log, reply_log = _prefilter_logs(ids, request_log, reply_log)
        requests = replies.strip_payloads(request_log).join(
            ids, _ID_COLUMN, "left_semi"
        )
        outcomes = materialize(replies.request_outcomes(requests, reply_log))
        image_writes = _build_image_writes(replies.extract_uploaded_images(outcomes))
        _commit_steps(
            store,
            lambda: _prepare_state_writes(
                store, replies.build_delivery_writes(outcomes).unionByName(image_writes)
            ),
            lambda: _prepare_error_writes(store, outcomes),
            lambda: _prepare_refusal_writes(store, outcomes, inputs.subscribers),
            lambda: _prepare_unmatched_reply_writes(
                store, reply_log, ids.join(outcomes, _ID_COLUMN, "left_anti")
            ),
            lambda: _prepare_followup_writes(
                store, _find_unsent_followups(outcomes, inputs.site_requests)
            ),
            *(partial(tracker.entry, df) for tracker, df in new_rows.items()),
        )


def record_posts(inputs: InputTables, store: TableStore) -> None:
    """Record the id, location, title and check value of every accepted post."""
    request_log = inputs.site_requests
    reply_log = inputs.site_replies
    posts = replies.strip_payloads(
        request_log.where(col("kind").isin(*replies.POST_KINDS))
    )
    unknown_ids = (
        reply_log.select(_ID_COLUMN)
        .distinct()
        .join(request_log, _ID_COLUMN, "left_anti")
    )
    with scratch_scope(inputs.spark):
        outcomes = materialize(
            replies.request_outcomes(
                posts, repartition_small_scan(reply_log, _ID_COLUMN)
            )
        )
        _commit_steps(
            store,
            lambda: _prepare_state_writes(
                store, replies.build_delivery_writes(outcomes)
            ),
            lambda: _prepare_error_writes(store, outcomes),
            lambda: _prepare_unmatched_reply_writes(store, reply_log, unknown_ids),
        )


def record_images(inputs: InputTables, store: TableStore) -> DataFrame:
    """Record every image that a site has accepted, and return the records."""
    outcomes = materialize(load_request_outcomes(inputs, "media"))
    images = replies.get_latest_image_records(outcomes)
    _commit_steps(
        store,
        lambda: _prepare_state_writes(store, _build_image_writes(images)),
        lambda: _prepare_error_writes(store, outcomes),
    )
    return images


def log_refusals(inputs: InputTables, store: TableStore) -> None:
    """Append each permanently refused request to the daily log and the error table exactly once."""
    with scratch_scope(inputs.spark):
        refused = materialize(
            load_request_outcomes(inputs).where(replies.is_refused()).drop("payload")
        )
        _commit_steps(
            store,
            lambda: _prepare_refusal_writes(store, refused, inputs.subscribers),
            lambda: _prepare_error_writes(store, refused),
        )


def plan_media_followups(inputs: InputTables, store: TableStore) -> DataFrame:
    """Return the unsent requests that describe and feature accepted images, enqueuing each once."""
    unsent = _find_unsent_followups(
        load_request_outcomes(inputs, "media"), inputs.site_requests
    )
    _commit_steps(store, lambda: _prepare_followup_writes(store, unsent))
    return unsent


def _prefilter_logs(ids: DataFrame, *logs: DataFrame) -> list[DataFrame]:
    """Bloom-filter each log by ``ids``, allowing false positives. The id range is pushed down to the scan."""
    min_id, max_id = ids.agg(F.min(_ID_COLUMN), F.max(_ID_COLUMN)).first()
    return [
        bloom_prefilter(
            log.where(col(_ID_COLUMN).between(min_id, max_id)), [_ID_COLUMN], ids
        )
        for log in logs
    ]


def _commit_steps(store: TableStore, *steps: Callable[[], _TableWrites]) -> None:
    """Run the steps concurrently and commit their writes, if any, as one batch."""
    results = run_concurrently(store.spark, *steps)
    if batch := {table: df for writes in results for table, df in writes.items()}:
        store.commit(batch)


def _prepare_state_writes(store: TableStore, writes: DataFrame) -> _TableWrites:
    return {
        tables.STATE: filter_unapplied_writes(
            writes, tables.load_state(store), "site_requests"
        )
    }


def _prepare_error_writes(store: TableStore, outcomes: DataFrame) -> _TableWrites:
    error_outcomes = outcomes.where(replies.problem().isNotNull())
    return tables.REPORTED_REQUESTS.once(
        store, error_outcomes, tables.ERRORS, replies.unrecorded
    )


def _prepare_refusal_writes(
    store: TableStore, outcomes: DataFrame, subscribers: DataFrame
) -> _TableWrites:
    def build_log_entries(refused: DataFrame) -> DataFrame:
        enriched = replies.with_site_name(refused, subscribers, default=None)
        return enriched.withColumn("log_date", to_date("refused_at"))

    refused = outcomes.where(replies.is_refused())
    return tables.LOGGED_REFUSALS.once(
        store, refused, tables.REFUSAL_LOG, build_log_entries
    )


def _prepare_unmatched_reply_writes(
    store: TableStore, reply_log: DataFrame, unknown_ids: DataFrame
) -> _TableWrites:
    def build_unrouted_rows(unmatched: DataFrame) -> DataFrame:
        reason = lit("unknown_request")
        return errors.build_error_rows(
            unmatched, "reply", reason, [_ID_COLUMN, "attempt"], "reply_body"
        )

    unmatched = materialize(
        broadcast_or_bloom_join(
            materialize(unknown_ids), reply_log, _ID_COLUMN
        ).distinct()
    )
    return tables.UNMATCHED_REPLIES.once(
        store, unmatched, tables.UNROUTED, build_unrouted_rows
    )


def _prepare_followup_writes(store: TableStore, unsent: DataFrame) -> _TableWrites:
    return tables.FOLLOWED_UP_UPLOADS.once(
        store, unsent, tables.OUTBOX, followups.followup_requests
    )


def _find_unsent_followups(outcomes: DataFrame, request_log: DataFrame) -> DataFrame:
    """Return unsent follow-ups. Any logged request could match, so all logged endpoints are checked."""
    candidates = materialize(followups.media_followups(outcomes))
    join_keys = ["kind", "endpoint"]
    return materialize(
        followups.unsent(
            candidates, bloom_prefilter(request_log, join_keys, candidates), *join_keys
        )
    )


def _build_image_writes(images: DataFrame) -> DataFrame:
    return replies.build_image_writes(images, "site_requests", _ID_COLUMN)
