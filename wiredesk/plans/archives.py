"""Migrate article archives to subscriber sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiredesk.functions.text import to_int
from wiredesk.mappings import BUILT_IN
from wiredesk.operators import delivery, registry, wordpress
from wiredesk.operators.entries import ITEM_ORDER
from wiredesk.operators.joins import join_without_broadcast
from wiredesk.plans import tables
from wiredesk.plans.delivery import DELIVERED_FIELDS, Delivery, build_delivery_batch
from wiredesk.plans.ingest import Ingest
from wiredesk.sources.scratch import scratch_scope
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables

ARCHIVE_TYPE = "Migration"

MIGRATED_POSTS = Table("migrated_posts")


def run_archive_migration(inputs: InputTables, store: TableStore) -> None:
    """Run the full pipeline for archive dumps only, and record the posts in ``MIGRATED_POSTS``.

    Articles duplicated in later dumps or sibling feeds are posted once, using the first version.
    """
    polls = tables.DELIVERED_POLLS.untaken(store, inputs.feed_polls)
    if polls is None:
        return
    archive_publishers = registry.filter_usable_publishers(inputs.publishers).where(
        (col("feed_type") == ARCHIVE_TYPE) & (col("route") == registry.SINGLE)
    )
    with scratch_scope(inputs.spark):
        feed_types = {ARCHIVE_TYPE: BUILT_IN[ARCHIVE_TYPE]}
        state = tables.load_state(store)
        ingest = Ingest(
            inputs, polls, state, DELIVERED_FIELDS, feed_types, only=archive_publishers
        )
        delivery_plan = Delivery.of_ingest(ingest)
        store.commit(
            {
                **build_delivery_batch(ingest, delivery_plan),
                MIGRATED_POSTS: _build_migrated_posts(delivery_plan),
            }
        )


def _build_migrated_posts(delivery_plan: Delivery) -> DataFrame:
    articles = delivery_plan.posts.select(
        *ITEM_ORDER,
        "post_date",
        col("post_title").alias("title"),
        "content",
        "excerpt",
        delivery.uploadable_images()["source_url"].alias("image_urls"),
    )
    destinations = delivery_plan.first_deliveries.select(
        *ITEM_ORDER,
        "sub_key",
        "delivered_key",
        wordpress.posts_endpoint().alias("endpoint"),
        col("userid").alias("author"),
        to_int("catid").alias("catid"),
    )
    return join_without_broadcast(destinations, articles, ITEM_ORDER)
