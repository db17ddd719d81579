"""Retry refused requests from the log once they are due and their site is available."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiredesk.functions.columns import to_utc_ntz
from wiredesk.operators import replies
from wiredesk.operators.backoff import Backoff, is_to_send, open_tasks, schedule
from wiredesk.operators.joins import broadcast_or_bloom_join
from wiredesk.operators.outbox import to_outbox_requests
from wiredesk.plans import tables
from wiredesk.sources.scratch import materialize, scratch_scope
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables

# The latest batch contains all open tasks. Waiting and held tasks form the queue for later runs.
RETRY_QUEUE = Table("retry_queue")

_TASK_COLUMNS = ("request_id", "sub_key", "delivered_key", "kind", "endpoint", "pos")
_SCHEDULE_COLUMNS = (
    "request_id",
    "delivered_key",
    "kind",
    "site_name",
    "refusals",
    "due_at",
    "action",
)


def schedule_retries(
    inputs: InputTables,
    store: TableStore,
    backoff: Backoff = Backoff(),
    now: datetime | None = None,
) -> DataFrame:
    """Append the retries that are ready to send to the outbox, and return the full schedule.

    Each refusal is processed only once. If the retry is logged and also refused, it counts as the
    task's next refusal. Payloads stay in the log and are read only for the requests being sent.

    Args:
        now: the current time in UTC. Defaults to the timestamp of the latest reply.
    """
    if now is None:
        (now,) = inputs.site_replies.agg(F.max("replied_at")).first()
    with scratch_scope(inputs.spark):
        classified = replies.request_outcomes(
            inputs.site_requests.select(*_TASK_COLUMNS), inputs.site_replies
        )
        outcomes = materialize(
            classified.select(*_TASK_COLUMNS, "outcome", "refused_at")
        )
        tasks, history = (
            replies.with_site_name(df, inputs.subscribers, default=None)
            for df in (materialize(open_tasks(outcomes)), outcomes)
        )
        planned = schedule(tasks, history, "request_id", to_utc_ntz(now), backoff)
        scheduled = materialize(planned.select(*_SCHEDULE_COLUMNS))
        batch = {RETRY_QUEUE: scheduled}
        unsent = tables.RESENT_REQUESTS.untaken(store, scheduled.where(is_to_send()))
        if unsent is not None:
            batch[tables.OUTBOX] = _build_retry_requests(unsent, inputs.site_requests)
            batch |= tables.RESENT_REQUESTS.entry(unsent)
        store.commit(batch)
    return store.read_last(RETRY_QUEUE)


def _build_retry_requests(tasks: DataFrame, site_requests: DataFrame) -> DataFrame:
    refused = broadcast_or_bloom_join(
        tasks.select("request_id", "action"), site_requests, "request_id"
    )
    return to_outbox_requests(
        refused.dropDuplicates(["request_id"]),
        ["request_id"],
        kind="kind",
        seq="pos",
        endpoint="endpoint",
        payload="payload",
        detail="action",
        check_field="check_field",
        check_value="check_value",
    )
