"""Selection and validation of the feeds in the publisher registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from wiredesk.functions import keys
from wiredesk.functions.columns import null_to_empty
from wiredesk.functions.text import equals_ignoring_case, to_int
from wiredesk.mappings import BUILT_IN, FeedTypes
from wiredesk.mappings.feed_types import multi_phase_types
from wiredesk.operators.errors import build_error_rows

# The items of a single-phase feed are stories; those of a multi-phase feed link to them.
SINGLE = "single"
MULTI = "multi"
UNROUTED = "unrouted"


def validate_publishers(
    publishers: DataFrame, pattern: str = "*", feed_types: FeedTypes = BUILT_IN
) -> DataFrame:
    """Return the publishers whose key matches the glob, with typed settings and a ``status``.

    The status is ``ok`` or the first of ``bad_pubid``, ``no_item_element``, ``unrouted`` and
    ``no_mapping`` that applies.
    """
    route = col("route")
    feed_type = col("feed_type")
    typed = publishers.where(keys.matches_glob("pub_key", pattern)).withColumns(
        {
            "pubid": to_int("pubid"),
            "feed_key": keys.feed_key("pub_key"),
            "is_reversed": col("re_sort_order").eqNullSafe("reverse"),
            "route": when(equals_ignoring_case("phase_type", "SinglePhase"), SINGLE)
            .when(equals_ignoring_case("phase_type", "MultiPhase"), MULTI)
            .otherwise(UNROUTED),
        }
    )
    return typed.withColumn(
        "status",
        when(isnull("pubid"), "bad_pubid")
        .when(null_to_empty("item_element") == "", "no_item_element")
        .when(route == UNROUTED, UNROUTED)
        .when((route == SINGLE) & feed_type.isin(*feed_types), "ok")
        .when(feed_type.isin(*multi_phase_types(feed_types)), "ok")
        .otherwise("no_mapping"),
    )


def build_publisher_errors(validated: DataFrame) -> DataFrame:
    """Build error rows for the publishers that ``validate_publishers`` flags as invalid."""
    return build_error_rows(
        validated.where(col("status") != "ok"), "publisher", "status", ["pub_key"]
    )


def filter_usable_publishers(publishers: DataFrame, pattern: str = "*") -> DataFrame:
    """Return the publishers whose polls and stories are read: those with an integer ``pubid``.

    Other configuration errors surface at the stage that needs the setting.
    """
    return (
        validate_publishers(publishers, pattern)
        .where(isnotnull("pubid"))
        .drop("status")
    )
