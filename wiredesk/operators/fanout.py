"""Fan out stories to their feed's subscriptions and resolve site-specific tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.text import equals_ignoring_case, to_int
from wiredesk.operators.errors import build_error_rows
from wiredesk.operators.joins import salted_join
from wiredesk.operators.outbox import SubscriberTypes

_SUBSCRIBER_PREFIX = "subscribers:"


def build_subscription_routes(
    publishers: DataFrame, subscribers: DataFrame, subscriber_types: SubscriberTypes
) -> DataFrame:
    """Join feeds to their subscriptions and add ``route_status`` to mark the servable routes.

    A subscription key is ``subscribers:<any text>:<feed name>``, and both parts may contain colons.
    Exploding every suffix that could be the feed name turns the pattern match into an equi-join.
    The status is ``ok``, ``unrouted`` for an unknown type or ``invalid`` for missing settings.
    """
    after_prefix = substr("sub_key", lit(len(_SUBSCRIBER_PREFIX) + 1))
    suffixes = regexp_extract_all(after_prefix, lit("(?s):(?=(.*))"), 1)
    statuses = [
        when(
            equals_ignoring_case("sub_type", name),
            when(subscriber_type.can_serve(), "ok").otherwise("invalid"),
        )
        for name, subscriber_type in subscriber_types.items()
    ]
    subscriptions = (
        subscribers.where(col("sub_key").startswith(_SUBSCRIBER_PREFIX))
        .withColumn("route_status", coalesce(*statuses, lit("unrouted")))
        .withColumn("ending", explode(suffixes))
    )
    feeds = publishers.select(
        keys.feed_name("pub_key").alias("ending"),
        *("pub_key", "feed_key", "feed_type", "source_name", "update_check_type"),
    )
    return feeds.join(subscriptions, "ending").drop("ending")


def filter_servable_routes(routes: DataFrame) -> DataFrame:
    """Return the routes that requests can be sent on."""
    return routes.where(col("route_status") == "ok").drop("route_status")


def build_route_errors(routes: DataFrame) -> DataFrame:
    """Build error rows for subscriptions that are missing a setting required by their type."""
    invalid_routes = routes.where(col("route_status") == "invalid")
    return build_error_rows(
        invalid_routes, "subscriber", "route_status", ["pub_key", "sub_key"]
    )


def fan_out(stories: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per story and feed route, with a ``delivered_key`` for the story and site.

    ``routes`` must be materialized so that its size is known.
    """
    delivered_key = keys.delivered_key(
        "sub_type", "site_name", "source_name", "content_key"
    )
    story_routes = salted_join(stories, routes, "pub_key")
    return story_routes.withColumn("delivered_key", delivered_key)


def look_up_tags(story_routes: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per story, route and ``subject``, with the site's ``tag_id`` or null."""
    tags = taxonomy.select("tax_key", to_int("tag_id").alias("tag_id"))
    return (
        story_routes.select("*", posexplode("subjects").alias("subject_no", "subject"))
        .withColumn(
            "tax_key",
            keys.taxonomy_key("sub_type", "site_name", "feed_type", "subject"),
        )
        .join(tags, "tax_key", "left")
        .drop("subjects", "tax_key")
    )


def with_tag_ids(
    story_routes: DataFrame, taxonomy: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` plus ``tags`` and ``unknown_subjects`` for each story-route pair.

    ``columns`` must uniquely identify a pair. Both arrays preserve subject order and duplicates.
    Most feed types have no subjects, so their rows skip the join and the shuffle.
    """

    def collect_in_subject_order(column: str, condition: Column) -> Column:
        collected = collect_list(when(condition, struct("subject_no", column)))
        return sort_array(collected)[column]

    tagged = (
        look_up_tags(story_routes, taxonomy)
        .groupBy(*columns)
        .agg(
            collect_in_subject_order("tag_id", isnotnull("tag_id")).alias("tags"),
            collect_in_subject_order("subject", isnull("tag_id")).alias(
                "unknown_subjects"
            ),
        )
    )
    untagged = story_routes.where(size("subjects") == 0).select(
        *columns, array().alias("tags"), array().alias("unknown_subjects")
    )
    return tagged.unionByName(untagged)
