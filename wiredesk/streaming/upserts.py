"""Streaming upserts into keyed tables. Late and out-of-order rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, isnotnull, make_dt_interval, to_date
from pyspark.sql.streaming import StreamingQuery

from wiredesk.operators import replies
from wiredesk.plans.tables import merge_journal
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import BATCH_COLUMN, TableStore, Table
from wiredesk.streaming.runner import Pace, read_landing, start

_HOUR_STAGE_KEYS = ("hour_start", "stage")

OUTCOMES = Table("outcomes", keys=("request_id",))
FAILURE_COUNTS = Table("failure_counts", keys=_HOUR_STAGE_KEYS)
FEED_FAILURE_COUNTS = Table("feed_failure_counts", keys=(*_HOUR_STAGE_KEYS, "feed_key"))


def start_state_upsert(
    landing_dir: str, store: TableStore, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Merge a stream of field writes and deletes into the store's state table."""
    writes_df = read_landing(store.spark, landing_dir, "state_writes", trigger_config)
    return start(
        writes_df,
        store,
        lambda batch_df: merge_journal(store, batch_df),
        trigger_config,
    )


def start_reply_outcomes(
    request_landing_dir: str,
    reply_landing_dir: str,
    store: TableStore,
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Upsert each request's current outcome into ``OUTCOMES``.

    Requests and replies are unioned and aggregated by request to avoid a stream-stream join. The
    state is one small row per request and is unaffected by duplicates or arrival order.
    """
    requests_df = read_landing(
        store.spark, request_landing_dir, "site_requests", trigger_config
    )
    replies_df = replies.parse_attempt_replies(
        read_landing(store.spark, reply_landing_dir, "site_replies", trigger_config)
    )
    summaries_df = (
        requests_df.select("request_id", "kind")
        .unionByName(replies_df, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(F.max("kind").alias("kind"), *replies.attempt_aggregates())
    )
    outcomes_df = replies.resolve_attempt_outcomes(summaries_df).where(
        isnotnull("kind")
    )
    return start(
        outcomes_df,
        store,
        lambda updates_df: store.commit({OUTCOMES: updates_df}),
        trigger_config,
    )


def start_failure_counts(
    landing_dir: str, store: TableStore, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Upsert counts of failures and affected feeds, per hour and stage, into ``FAILURE_COUNTS``.

    The stream counts failures per feed. The hours updated by a batch are then re-aggregated from
    those counts, which gives an exact distinct feed count without storing a set of feed keys.
    """
    failed_at = col("failed_at")
    midnight = to_date(failed_at).cast("timestamp_ntz")
    hour_start = midnight + make_dt_interval(hours=hour(failed_at))
    feed_counts_df = (
        read_landing(store.spark, landing_dir, "failures", trigger_config)
        .select("failure_id", "failed_at", "stage", "feed_key")
        .dropDuplicates(["failure_id"])
        .groupBy(hour_start.alias("hour_start"), "stage", "feed_key")
        .agg(
            count("*").alias("failure_count"), F.max(failed_at).alias("last_failed_at")
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = versions_df = materialize(batch_df)
        if store.has(FEED_FAILURE_COUNTS):
            updated_keys_df = updates_df.select(*_HOUR_STAGE_KEYS).distinct()
            stored_df = store.versions(FEED_FAILURE_COUNTS).drop(BATCH_COLUMN)
            versions_df = updates_df.unionByName(
                stored_df.join(updated_keys_df, list(_HOUR_STAGE_KEYS), "left_semi")
            )
        store.commit(
            {
                FEED_FAILURE_COUNTS: updates_df,
                FAILURE_COUNTS: _aggregate_feed_failures(versions_df),
            }
        )

    return start(feed_counts_df, store, process_batch, trigger_config)


def _aggregate_feed_failures(versions_df: DataFrame) -> DataFrame:
    """Roll up per-feed failure counts by hour and stage.

    Counts only increase, so the maximum across a feed's row versions is its current count.
    """
    last_failed_at = F.max("last_failed_at").alias("last_failed_at")
    return (
        versions_df.groupBy(*FEED_FAILURE_COUNTS.keys)
        .agg(F.max("failure_count").alias("failure_count"), last_failed_at)
        .groupBy(*_HOUR_STAGE_KEYS)
        .agg(
            F.sum("failure_count").alias("failure_count"),
            count("feed_key").alias("feed_count"),
            last_failed_at,
        )
    )
