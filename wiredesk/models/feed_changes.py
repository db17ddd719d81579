"""Feature engineering for predicting whether a poll will detect a feed change."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    cos,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    log1p,
    sin,
    when,
)

from wiredesk.functions.columns import seconds_between
from wiredesk.models.logistic import Examples, smoothed_log_odds
from wiredesk.operators.gates import NEW, UPDATED, passes_gate
from wiredesk.operators.ordered import running_count_if, latest, with_running_aggregates
from wiredesk.sources.scratch import materialize


def build_poll_examples(gated_polls: DataFrame) -> Examples:
    """Build one labelled example per poll that has an earlier poll to compare against.

    Features use only data available before the fetch: the time and the feed's poll history.
    """
    polls = materialize(
        gated_polls.where(isnotnull("status")).select(
            "poll_id", "pub_key", "feed_key", "fetched_at", "status"
        )
    )
    is_changed = col("status") == UPDATED
    fetched_at = col("fetched_at")
    aggregates = {
        "polls": running_count_if(col("status") != NEW),
        "changes": running_count_if(is_changed),
        "changed_last": latest(is_changed),
        "first_poll_at": latest(when(col("status") == NEW, fetched_at)),
        "last_poll_at": latest(fetched_at),
        "last_change_at": latest(when(passes_gate(), fetched_at)),
    }
    changes_per_hour = (col("changes") + 1) / (
        _hours_between("first_poll_at", "last_poll_at") + 24
    )
    hour_angle = hour(fetched_at) * (2 * math.pi / 24)
    features = [
        smoothed_log_odds("changes", "polls", prior=0.5, strength=2),
        log(changes_per_hour * _hours_between("last_poll_at", "fetched_at") + 0.01),
        log1p(_hours_between("last_poll_at", "fetched_at")),
        log1p(_hours_between("last_change_at", "last_poll_at")),
        col("changed_last"),
        sin(hour_angle),
        cos(hour_angle),
    ]
    df = with_running_aggregates(polls, ["feed_key"], ["poll_id"], aggregates).where(
        col("status") != NEW
    )
    return Examples.of(
        df, ["poll_id", "pub_key"], fetched_at, features, label=is_changed
    )


def _hours_between(start: str, end: str) -> Column:
    """Return the elapsed hours, clamped at zero because polls can arrive out of order."""
    return greatest(seconds_between(start, end).cast("double") / 3600, lit(0.0))
