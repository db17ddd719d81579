"""Build delivery requests for new and changed stories.

Deliveries are classified on narrow rows. Story text is joined in last, and only for the sites
that will receive it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiredesk.functions import keys
from wiredesk.functions.text import equals_ignoring_case
from wiredesk.mappings import BUILT_IN, FeedTypes
from wiredesk.operators import delivery, fanout, registry, send_order, stories
from wiredesk.operators.entries import ITEM_ORDER
from wiredesk.operators.errors import build_error_rows
from wiredesk.operators.gates import ERROR, NEW
from wiredesk.operators.joins import last_per_key, filter_by_keys, union_all
from wiredesk.operators.outbox import Deliveries, SubscriberTypes
from wiredesk.operators.state import State
from wiredesk.operators.wordpress import WORDPRESS
from wiredesk.plans import tables
from wiredesk.plans.arrivals import ARRIVAL_ORDER, Arrivals
from wiredesk.plans.ingest import STORY_FIELDS, Ingest
from wiredesk.sources.scratch import run_concurrently, materialize, scratch_scope
from wiredesk.sources.store import BATCH_COLUMN, DerivedRows, TableStore, Table
from wiredesk.sources.tables import InputTables

SUBSCRIBER_TYPES: SubscriberTypes = MappingProxyType({"WordPress": WORDPRESS})

# Mapped columns needed to classify deliveries, plus those needed to build the requests.
CHECK_FIELDS = ("content_md5", "sequence_text")
POST_FIELDS = (
    *CHECK_FIELDS,
    "subjects",
    "post_date",
    "post_title",
    "content",
    "excerpt",
    "images",
)
DELIVERED_FIELDS = tuple(dict.fromkeys(STORY_FIELDS + POST_FIELDS))

NUMBERED_STEPS = Table(
    "numbered_steps",
    keys=("delivered_key",),
    columns="delivered_key string, steps int, post_step int",
    bucketed=True,
)


def load_subscription_routes(
    inputs: InputTables, subscriber_types: SubscriberTypes = SUBSCRIBER_TYPES
) -> DataFrame:
    """Load the subscriptions to each usable publisher's feed, including unservable ones."""
    publishers = registry.filter_usable_publishers(inputs.publishers)
    return fanout.build_subscription_routes(
        publishers, inputs.subscribers, subscriber_types
    )


@dataclass(frozen=True)
class Delivery:
    """Pipeline stages for delivering one batch of stories, each computed lazily on first access.

    Attributes:
        inputs: supplies the publishers, the subscribers and the taxonomy.
        changed: the stories to deliver.
        posts: the materialized ``POST_FIELDS`` of at least those stories.
        order: the columns that identify a story in both DataFrames and define arrival order.
        state: the state from previous batches; if None, nothing has been delivered yet.
        repost: also update the posts whose story has changed.
    """

    inputs: InputTables
    changed: DataFrame
    posts: DataFrame
    order: Sequence[str]
    state: State | None = None
    subscriber_types: SubscriberTypes = field(default_factory=lambda: SUBSCRIBER_TYPES)
    repost: bool = False

    @classmethod
    def of_arrivals(
        cls, arrivals: Arrivals, subscriber_types: SubscriberTypes = SUBSCRIBER_TYPES
    ) -> Delivery:
        """Create a delivery plan for individual story documents."""
        changed = arrivals.changed
        posts = stories.readable(arrivals.records)
        return cls(
            arrivals.inputs,
            changed,
            posts,
            ARRIVAL_ORDER,
            arrivals.state,
            subscriber_types,
        )

    @classmethod
    def of_ingest(
        cls, ingest: Ingest, subscriber_types: SubscriberTypes = SUBSCRIBER_TYPES
    ) -> Delivery:
        """Create a delivery plan for stories extracted from feed polls."""
        changed = ingest.stories
        return cls(
            ingest.inputs, changed, changed, ITEM_ORDER, ingest.state, subscriber_types
        )

    @cached_property
    def routes(self) -> DataFrame:
        """``load_subscription_routes``, materialized so the fan-out join has size statistics."""
        return materialize(load_subscription_routes(self.inputs, self.subscriber_types))

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per story and servable subscription to its feed, without the story text."""
        mapped_columns = [
            name for name in ("subjects", *CHECK_FIELDS) if name in self.changed.columns
        ]
        projected = self.changed.select(
            *self.order, "pub_key", "content_key", "status", *mapped_columns
        )
        return fanout.fan_out(projected, fanout.filter_servable_routes(self.routes))

    @cached_property
    def checked(self) -> DataFrame:
        """``pairs`` with their check values, materialized so the fan-out runs only once."""
        return materialize(delivery.with_update_check(self.pairs))

    @cached_property
    def gated(self) -> DataFrame:
        """``pairs`` classified by delivery status."""
        return delivery.classify_deliveries(self.checked, self.order, self.state)

    @cached_property
    def decisions(self) -> DataFrame:
        """``gated``, materialized for the downstream stages that each read a subset of it."""
        return materialize(self.gated)

    @cached_property
    def first_deliveries(self) -> DataFrame:
        """The pairs in which the story is new to the site."""
        return self.decisions.where(col("status") == NEW)

    @cached_property
    def categories(self) -> DataFrame:
        """The pairs that attach a category to a story, through a new post or a separate request."""
        valid_pairs = self.decisions.where(col("status") != ERROR).drop("subjects")
        return materialize(
            delivery.filter_unattached_categories(valid_pairs, self.order, self.state)
        )

    @cached_property
    def updates(self) -> DataFrame:
        """The materialized pairs whose story supersedes a post with a recorded id."""
        recorded = delivery.filter_recorded_pairs(self.checked, self.state)
        return materialize(delivery.accept_updates(materialize(recorded), self.order))

    def requests(self) -> DataFrame:
        """Build the outbox rows, delegating to each subscriber type for its subscriptions."""
        additional_categories = self.categories.where(col("status") != NEW)

        def get_deliveries_for_type(type_name: str) -> Deliveries:
            matches_type = equals_ignoring_case("sub_type", type_name)
            return Deliveries(
                order=self.order,
                first=self.first_deliveries.where(matches_type),
                further=additional_categories.where(matches_type),
                updates=self.updates.where(matches_type) if self.repost else None,
                posts=self.posts,
                taxonomy=self.inputs.taxonomy,
                state=self.state,
            )

        return union_all(
            subscriber_type.build_requests(get_deliveries_for_type(name))
            for name, subscriber_type in self.subscriber_types.items()
        )

    def errors(self) -> DataFrame:
        """Build error rows for pairs that could not be classified."""
        failed_pairs = self.decisions.where(col("status") == ERROR)
        id_columns = [*self.order, "sub_key", "delivered_key"]
        return build_error_rows(
            failed_pairs, "delivery", "reason", id_columns, "check_value"
        )

    def unrouted(self) -> DataFrame:
        """Build an error row per story and subscription with an unknown type or missing setting."""
        unservable_routes = self.routes.where(col("route_status") != "ok")
        pairs = fanout.fan_out(
            self.changed.select(*self.order, "pub_key", "content_key"),
            unservable_routes,
        )
        id_columns = [*self.order, "sub_key", "content_key"]
        return build_error_rows(
            pairs, "subscriber", "route_status", id_columns, "sub_type"
        )

    def state_writes(self, log: str) -> DataFrame:
        """Build state rows that mark the planned posts, updates and categories as delivered."""
        write_id = self.order[0]
        writes = [
            delivery.build_check_writes(self.first_deliveries, log, write_id),
            delivery.build_category_writes(self.categories, log, write_id),
        ]
        if self.repost:
            latest_updates = last_per_key(
                self.updates, delivery.DELIVERY_CHECK_KEY, self.order
            )
            writes.append(delivery.build_check_writes(latest_updates, log, write_id))
        return union_all(writes)


@dataclass(frozen=True)
class FeedDelivery:
    """End-to-end job that turns landed polls into outbox requests, one batch at a time.

    Planned requests are treated as delivered. ``plans.recording`` records the requests that the
    sites accept, and ``plans.feedback`` schedules rejected ones for retry.

    Attributes:
        pattern: a glob over publisher keys that selects the feeds to process.
        repost: also update the posts whose story has changed, once their id is recorded.
        in_send_order: also plan the featured-image and image metadata requests, and write each
            delivery's requests to a single file of the batch, numbered in send order.
        ingest_type: the class that reads the polls; use ``DownloadIngest`` for raw files.
    """

    inputs: InputTables
    store: TableStore
    pattern: str = "publishers:*"
    feed_types: FeedTypes = field(default_factory=lambda: BUILT_IN)
    subscriber_types: SubscriberTypes = field(default_factory=lambda: SUBSCRIBER_TYPES)
    repost: bool = False
    in_send_order: bool = False
    ingest_type: type[Ingest] = Ingest

    def run(
        self, polls: DataFrame | None = None, *, check_registries: bool = True
    ) -> None:
        """Commit one batch for the unprocessed polls, if there are any.

        Args:
            polls: the polls to consider; defaults to all landed polls.
            check_registries: also report invalid publishers and subscriptions as errors.
        """
        landed = self.inputs.feed_polls if polls is None else polls
        selected = landed.where(keys.matches_glob("pub_key", self.pattern))
        unprocessed = tables.DELIVERED_POLLS.untaken(self.store, selected)
        if unprocessed is not None:
            with scratch_scope(self.inputs.spark):
                self.store.commit(self._batch(unprocessed, check_registries))

    def _batch(
        self, polls: DataFrame, check_registries: bool
    ) -> dict[Table, DataFrame | DerivedRows]:
        state = tables.load_state(self.store)
        ingest = self.ingest_type(
            self.inputs, polls, state, DELIVERED_FIELDS, self.feed_types
        )
        delivery_plan = replace(
            Delivery.of_ingest(ingest, self.subscriber_types), repost=self.repost
        )
        batch = build_delivery_batch(ingest, delivery_plan)
        if check_registries:
            validated = registry.validate_publishers(
                self.inputs.publishers, self.pattern, self.feed_types
            )
            errors = [
                registry.build_publisher_errors(validated),
                fanout.build_route_errors(delivery_plan.routes),
            ]
            batch[tables.ERRORS] = union_all([batch[tables.ERRORS], *errors])
        if self.in_send_order:
            batch |= self._ordered(batch[tables.OUTBOX], delivery_plan.decisions)
        return batch

    def _ordered(
        self, requests: DataFrame, pairs: DataFrame
    ) -> dict[Table, DataFrame | DerivedRows]:
        """Number each delivery's steps, continuing the sequence from previous batches."""
        previous_steps, key = None, "delivered_key"
        if self.store.has(NUMBERED_STEPS):
            stored_steps = self.store.versions(NUMBERED_STEPS)
            matched_steps = filter_by_keys(
                stored_steps, key, pairs.select(key), self.store.buckets
            )
            previous_steps = last_per_key(matched_steps, [key], [BATCH_COLUMN]).drop(
                BATCH_COLUMN
            )
        steps = send_order.assign_step_numbers(
            send_order.with_image_followups(requests), previous_steps
        )
        step_counts = DerivedRows(
            tables.OUTBOX, partial(send_order.summarize_steps, earlier=previous_steps)
        )
        return {tables.OUTBOX: steps, NUMBERED_STEPS: step_counts}


def build_delivery_batch(
    ingest: Ingest, delivery_plan: Delivery
) -> dict[Table, DataFrame]:
    """Build the rows to commit to each table for a batch of polls and its story deliveries."""
    requests, ingest_writes = run_concurrently(
        ingest.inputs.spark,
        delivery_plan.requests,
        lambda: materialize(ingest.state_writes()),
    )
    return {
        tables.OUTBOX: requests,
        tables.ERRORS: ingest.errors().unionByName(delivery_plan.errors()),
        tables.UNROUTED: ingest.unrouted().unionByName(delivery_plan.unrouted()),
        tables.STATE: ingest_writes.unionByName(
            delivery_plan.state_writes("feed_polls")
        ),
        **tables.DELIVERED_POLLS.entry(ingest.poll_index),
    }


def run_story_delivery(
    inputs: InputTables,
    store: TableStore,
    feed_types: FeedTypes = BUILT_IN,
    subscriber_types: SubscriberTypes = SUBSCRIBER_TYPES,
) -> None:
    """Commit the requests for unprocessed story documents, resuming from the persisted state."""
    story_docs = tables.DELIVERED_STORIES.untaken(store, inputs.story_docs)
    if story_docs is None:
        return
    with scratch_scope(inputs.spark):
        arrivals = Arrivals(
            inputs, POST_FIELDS, tables.load_state(store), feed_types, story_docs
        )
        delivery_plan = Delivery.of_arrivals(arrivals, subscriber_types)
        store.commit(
            {
                tables.OUTBOX: delivery_plan.requests(),
                tables.ERRORS: arrivals.errors().unionByName(delivery_plan.errors()),
                tables.UNROUTED: delivery_plan.unrouted(),
                tables.STATE: arrivals.digest_writes().unionByName(
                    delivery_plan.state_writes("story_docs")
                ),
                **tables.DELIVERED_STORIES.entry(arrivals.records),
            }
        )
