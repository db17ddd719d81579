"""Queries that plan the requests for delivering stories to subscriber sites."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiredesk.examples.webhook import WEBHOOK
from wiredesk.operators import delivery, fanout, wordpress
from wiredesk.operators.entries import ITEM_ORDER
from wiredesk.operators.joins import bloom_inner_join
from wiredesk.operators.outbox import SubscriberTypes
from wiredesk.operators.state import State
from wiredesk.plans import tables
from wiredesk.plans.archives import MIGRATED_POSTS, run_archive_migration
from wiredesk.plans.arrivals import ARRIVAL_ORDER, Arrivals
from wiredesk.plans.backfill import run_backfill
from wiredesk.plans.delivery import (
    CHECK_FIELDS,
    SUBSCRIBER_TYPES,
    Delivery,
    FeedDelivery,
    run_story_delivery,
    load_subscription_routes,
)
from wiredesk.plans.retry import RetryLoop
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import BATCH_COLUMN, TableStore
from wiredesk.sources.tables import (
    InputTables,
    split_by_id_range,
    repartition_small_scan,
)

REQUEST_SUMMARY_COLUMNS = ("sub_key", "kind", "seq", "delivered_key", "detail", "tags")
DEFAULT_RETRY_CYCLES = 3


def feed_delivery_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Run the full pipeline on landed polls as a single batch and return the outbox.

    Later runs on the same directories are incremental and process only newly landed polls.
    """
    store = TableStore.at(spark, output_dir, state_dir)
    FeedDelivery(InputTables(spark, data_dir), store, pattern).run()
    return store.read(tables.OUTBOX).select(*ITEM_ORDER, *REQUEST_SUMMARY_COLUMNS)


def archive_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the article archives and return each migrated post with its images."""
    store = TableStore.at(spark, output_dir)
    run_archive_migration(InputTables(spark, data_dir), store)
    return store.read(MIGRATED_POSTS).drop(BATCH_COLUMN)


def story_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan the post, upload, meta key and additional category requests for incoming stories."""
    store = TableStore.at(spark, output_dir)
    run_story_delivery(InputTables(spark, data_dir), store)
    return store.read(tables.OUTBOX).select("arrival_id", *REQUEST_SUMMARY_COLUMNS)


def delivery_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume ``story_delivery`` from the state of previous runs to avoid duplicate requests."""
    inputs = InputTables(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    tables.restore_state(store, inputs.state_writes)
    run_story_delivery(inputs, store)
    return store.read(tables.OUTBOX).select(
        "arrival_id", *REQUEST_SUMMARY_COLUMNS, "post_id"
    )


def outbox_send_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, writing each delivery's requests to one outbox file in send order.

    ``needs_step`` is the ``step_no`` of the prerequisite request whose reply supplies a required id.
    """
    store = TableStore.at(spark, output_dir)
    FeedDelivery(
        InputTables(spark, data_dir), store, pattern="*", in_send_order=True
    ).run()
    return store.read(tables.OUTBOX).select(
        "delivered_key", "step_no", *ITEM_ORDER, "sub_key", "kind", "seq", "needs_step"
    )


def delivery_retry_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cycles: int = DEFAULT_RETRY_CYCLES,
) -> DataFrame:
    """Replay delivery of all polls against logged site replies; return one row per post attempt.

    A rejected post is retried with the story from the next poll that contains it, from any feed.
    Retries stop when the post is accepted, a reply is missing, or no later poll contains the story.

    Args:
        cycles: Number of batches to split the polls into. Does not affect the result.
    """
    posts = _run_retry_loop(spark, data_dir, output_dir, cycles).posts()
    reply_cols = (
        "outcome",
        "post_id",
        col("postlocation").alias("reply_location"),
        "reason",
    )
    return posts.select(
        "delivered_key", "try_no", *ITEM_ORDER, "sub_key", "title", *reply_cols
    )


def post_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cycles: int = DEFAULT_RETRY_CYCLES,
) -> DataFrame:
    """Return upload, description and meta key steps, sent or not, for accepted retry loop posts."""
    steps = (
        _run_retry_loop(spark, data_dir, output_dir, cycles)
        .followups()
        .where("kind != 'category'")
    )
    result_cols = ("post_id", "endpoint", "outcome", "media_id", "reason")
    return steps.select("delivered_key", "try_no", "kind", "seq", *result_cols)


def story_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan backfill requests for stories that sites missed due to cross-feed deduplication."""
    inputs = InputTables(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    tables.restore_state(store, inputs.state_writes)
    run_backfill(inputs, store)
    return store.read(tables.OUTBOX).select(
        "delivered_key", "kind", "seq", "arrival_id", "sub_key", "detail", "tags"
    )


def custom_subscriber_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    own_types: SubscriberTypes | None = None,
) -> DataFrame:
    """Deliver to WordPress and custom subscriber types. By default, ``Other`` uses a webhook."""
    types = {
        **SUBSCRIBER_TYPES,
        **({"Other": WEBHOOK} if own_types is None else own_types),
    }
    store = TableStore.at(spark, output_dir)
    run_story_delivery(InputTables(spark, data_dir), store, subscriber_types=types)
    return store.read(tables.OUTBOX).select(
        "arrival_id", "sub_key", "kind", "seq", "delivered_key", "endpoint", "payload"
    )


def subscriber_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's subscriptions with their routing status."""
    routes = load_subscription_routes(InputTables(spark, data_dir))
    return routes.select(
        "pub_key", "sub_key", "site_name", col("route_status").alias("status")
    )


def subscriber_fanout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fan out new and updated stories to subscribers, writing unroutable pairs to ``UNROUTED``."""
    plan = _build_delivery(spark, data_dir)
    TableStore.at(spark, output_dir).commit({tables.UNROUTED: plan.unrouted()})
    return plan.pairs.select(
        "arrival_id", "sub_key", "site_name", "feed_key", "content_key", "delivered_key"
    )


def story_tag_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map story subjects to each target site's tag ids and list the unmapped subjects."""
    plan = _build_delivery(spark, data_dir, "subjects")
    return fanout.with_tag_ids(
        plan.pairs, plan.inputs.taxonomy, "arrival_id", "sub_key"
    )


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's change status per site, using the publisher's update check type."""
    return _build_delivery(spark, data_dir, *CHECK_FIELDS).gated.select(
        "arrival_id", "sub_key", "delivered_key", "check_field", "check_value", "status"
    )


def post_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON create request to the outbox for each new post."""
    plan = _build_delivery(
        spark,
        data_dir,
        *CHECK_FIELDS,
        "subjects",
        *wordpress.STORY_JSON_FIELDS.values(),
    )
    requests = wordpress.build_post_requests(
        plan.first_deliveries, plan.posts, plan.inputs.taxonomy, ARRIVAL_ORDER
    )
    store = TableStore.at(spark, output_dir)
    store.commit({tables.OUTBOX: requests})
    return store.read_last(tables.OUTBOX).select(
        "arrival_id", "sub_key", "endpoint", "payload"
    )


def post_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan an update to the existing post whenever a delivered story changes (repost mode)."""
    plan = _build_delivery(
        spark, data_dir, *CHECK_FIELDS, *wordpress.STORY_JSON_FIELDS.values()
    )
    stored_state = State.from_journal(plan.inputs.state_writes)
    updates = replace(plan, state=stored_state).updates
    requests = wordpress.build_update_requests(updates, plan.posts, ARRIVAL_ORDER)
    TableStore.at(spark, output_dir).commit({tables.OUTBOX: requests})
    texts = plan.posts.select("arrival_id", col("post_title").alias("title"), "content")
    return bloom_inner_join(updates, texts, *ARRIVAL_ORDER).select(
        "arrival_id",
        "sub_key",
        "delivered_key",
        wordpress.post_endpoint(col("post_id")).alias("endpoint"),
        "old_value",
        "check_value",
        "title",
        "content",
    )


def category_attach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan one request per category missing from an existing post and record it in the state."""
    plan = _build_delivery(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    stored_state = tables.restore_state(store, plan.inputs.state_writes)
    posted = delivery.filter_posted_pairs(plan.pairs, stored_state)
    categories = materialize(
        delivery.filter_unattached_categories(posted, ARRIVAL_ORDER, stored_state)
    )
    store.commit(
        {
            tables.OUTBOX: wordpress.build_category_requests(categories, ARRIVAL_ORDER),
            tables.STATE: delivery.build_category_writes(
                categories, "story_docs", "arrival_id"
            ),
        }
    )
    endpoint = wordpress.category_endpoint().alias("endpoint")
    return categories.select(
        "category_key", "arrival_id", "sub_key", "catid", "catname", endpoint
    )


def media_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan one upload per image of each new post, skipping images already in the state."""
    plan = _build_delivery(spark, data_dir, *CHECK_FIELDS, "post_date", "images")
    stored_state = State.from_journal(plan.inputs.state_writes)
    uploads = materialize(
        delivery.get_images_to_upload(
            plan.first_deliveries, plan.posts, ARRIVAL_ORDER, stored_state
        )
    )
    requests = wordpress.build_media_requests(uploads, ARRIVAL_ORDER)
    TableStore.at(spark, output_dir).commit({tables.OUTBOX: requests})
    return uploads.select(
        "arrival_id",
        "sub_key",
        col("image_no").alias("pos"),
        "image_key",
        wordpress.media_endpoint().alias("endpoint"),
        "source_url",
        "mimetype",
        "upload_name",
        "featured",
    )


def _run_retry_loop(
    spark: SparkSession, data_dir: str, output_dir: str | None, cycles: int
) -> RetryLoop:
    """Run the retry loop against the logged site replies.

    The log has one reply per follow-up and post attempt, so rejected follow-ups are not retried.
    """
    inputs = InputTables(spark, data_dir)
    loop = RetryLoop(inputs, TableStore.at(spark, output_dir))
    replies = repartition_small_scan(inputs.site_answers, "delivered_key")
    loop.run(split_by_id_range(inputs.feed_polls, "poll_id", cycles), replies)
    return loop


def _build_delivery(spark: SparkSession, data_dir: str, *columns: str) -> Delivery:
    return Delivery.of_arrivals(Arrivals(InputTables(spark, data_dir), columns))
