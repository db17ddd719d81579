"""Apply worker failures and refused posts to the saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit, struct

from wiredesk.operators import errors, recovery, replies
from wiredesk.operators.joins import lookup_join
from wiredesk.plans import tables
from wiredesk.plans.recording import load_request_outcomes
from wiredesk.sources.ledger import ProcessedIdTracker
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables


def log_failures(failures: DataFrame, store: TableStore) -> None:
    """Append the failures that are not yet in the error log."""
    if batch := _build_error_log_batch(failures, store):
        store.commit(batch)


def recover_failures(failures: DataFrame, store: TableStore) -> DataFrame:
    """Log new failures, reset the affected digests and return the changed fields.

    Each failure is applied only once, so it cannot undo the retry it triggered.
    """
    state = tables.load_required_state(store)
    unapplied = tables.APPLIED_FAILURES.untaken(store, failures)
    if unapplied is None:
        return recovery.build_failure_changes(failures.where(lit(False)), state)
    changes = materialize(recovery.build_failure_changes(unapplied, state))
    store.commit(
        {
            **_build_error_log_batch(unapplied, store),
            tables.STATE: recovery.build_change_writes(changes, "failures"),
            **tables.APPLIED_FAILURES.entry(unapplied),
        }
    )
    return changes


def requeue_refused(inputs: InputTables, store: TableStore) -> DataFrame:
    """Requeue refused posts so the next poll plans them again, and return the changed fields.

    A delivery is skipped if any of its posts was accepted or is still pending. Each refusal is
    processed only once, so it cannot invalidate the replacement post.
    """
    last_post = F.max(struct("request_id", "content_key", "feed_key")).alias("last")
    refused = materialize(
        load_request_outcomes(inputs, "post")
        .groupBy("delivered_key")
        .agg(last_post, bool_and(col("outcome") == replies.FATAL).alias("all_refused"))
        .where("all_refused")
        .select("delivered_key", "last.*")
    )
    return _requeue(refused, store, tables.REQUEUED_POSTS, "site_replies")


def requeue_failed(inputs: InputTables, store: TableStore) -> DataFrame:
    """Like ``requeue_refused``, but for posts whose worker failed during delivery.

    Resetting digests is not enough, because planning already marked these posts as delivered. A
    delivery is skipped if its post has a recorded id or the log shows it as accepted.
    """
    posted = (
        load_request_outcomes(inputs, "post")
        .where(replies.is_accepted())
        .select("delivered_key")
    )
    delivery_failures = inputs.failures.where(col("stage") == recovery.DELIVERY_STAGE)
    failed = delivery_failures.where(isnotnull("delivered_key")).select(
        "failure_id", "delivered_key", "content_key", "feed_key"
    )
    unposted = materialize(lookup_join(failed, posted, ["delivered_key"], "left_anti"))
    return _requeue(unposted, store, tables.REQUEUED_FAILURES, "failures")


def _requeue(
    posts: DataFrame, store: TableStore, tracker: ProcessedIdTracker, log_name: str
) -> DataFrame:
    state = tables.load_required_state(store)
    unprocessed = tracker.untaken(store, posts)
    if unprocessed is None:
        return recovery.build_requeue_changes(posts.where(lit(False)), state)
    changes = materialize(recovery.build_requeue_changes(unprocessed, state))
    store.commit(
        {
            tables.STATE: recovery.build_change_writes(changes, log_name),
            **tracker.entry(unprocessed),
        }
    )
    return changes


def _build_error_log_batch(
    failures: DataFrame, store: TableStore
) -> dict[Table, DataFrame]:
    return tables.LOGGED_FAILURES.once(
        store, failures, tables.ERROR_LOG, errors.build_log_entries
    )
