"""Reports on subscriber site reliability, outages, incomplete deliveries and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    grouping,
    percentile_approx,
    try_divide,
    when,
)

from wiredesk.functions.columns import seconds_between
from wiredesk.operators.ordered import latest, with_running_aggregates
from wiredesk.operators.replies import (
    FATAL,
    OK,
    PENDING,
    RETRIED,
    is_accepted,
    with_site_name,
)
from wiredesk.sources.scratch import materialize

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def site_reliability(outcomes: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Count requests by outcome for each site and request kind, with a total row per site."""
    outcome_counts = {
        f"{outcome}_count": count_if(col("outcome") == outcome)
        for outcome in (OK, RETRIED, FATAL, PENDING)
    }
    completed_count = count_if(col("outcome") != PENDING)
    return (
        with_site_name(outcomes, subscribers)
        .groupingSets([["site_name", "kind"], ["site_name"]], "site_name", "kind")
        .agg(
            (grouping("kind") == 1).alias("is_total"),
            F.count("*").alias("requests"),
            *(count.alias(name) for name, count in outcome_counts.items()),
            try_divide(count_if(is_accepted()), completed_count).alias("success_rate"),
        )
        .withColumn("kind", when(col("is_total"), "all").otherwise(col("kind")))
    )


def site_outages(
    outcomes: DataFrame, subscribers: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive fatal requests per site.

    Requests are grouped by the last preceding success, so each group contains a failure streak
    and the success that ends it.
    """
    sites = subscribers.select("sub_key", "site_name").dropna()
    completed = materialize(
        outcomes.where(col("outcome") != PENDING)
        .join(sites, "sub_key")
        .select("site_name", "request_id", "sent_at", "delivered_key", "outcome")
    )
    failed = col("outcome") == FATAL

    def when_failed(column: str) -> Column:
        return when(failed, col(column))

    last_success = {"after_id": latest(when(~failed, col("request_id")))}
    return (
        with_running_aggregates(
            completed,
            ["site_name"],
            ["request_id"],
            {**last_success, "ends": latest(failed)},
        )
        .where(failed | col("ends"))
        .groupBy("site_name", "after_id")
        .agg(
            F.min(when_failed("request_id")).alias("first_request_id"),
            F.max(when_failed("request_id")).alias("last_request_id"),
            F.min(when_failed("sent_at")).alias("started_at"),
            F.max(when_failed("sent_at")).alias("ended_at"),
            count_if(failed).alias("failed_requests"),
            count_distinct(when_failed("delivered_key")).alias("stories_hit"),
            F.min(when(~failed, col("sent_at"))).alias("recovered_at"),
        )
        .where(col("failed_requests") >= min_failures)
        .drop("after_id")
    )


def incomplete_deliveries(outcomes: DataFrame) -> DataFrame:
    """Return deliveries classified as ``undelivered``, ``posted_twice`` or ``partial``."""
    is_post = col("kind") == "post"
    problem = (
        when(col("accepted_posts") == 0, "undelivered")
        .when(col("accepted_posts") > 1, "posted_twice")
        .when(col("open_followups") > 0, "partial")
    )
    deliveries = outcomes.groupBy("delivered_key").agg(
        count_if(is_post).alias("post_requests"),
        count_if(is_post & is_accepted()).alias("accepted_posts"),
        count_if(~is_post & ~is_accepted()).alias("open_followups"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return deliveries.where((col("post_requests") > 0) & problem.isNotNull()).select(
        "delivered_key", problem.alias("problem"), *deliveries.columns[1:]
    )


def reply_latency(first_attempts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Estimate the ``LATENCY_QUANTILES`` of each site's reply latency, within 0.1% rank error.

    Each task aggregates its rows into a sketch, avoiding a full sort of a busy site's latencies.
    """
    latency_ms = (seconds_between("sent_at", "replied_at") * 1000).cast("double")
    quantiles = percentile_approx(
        latency_ms, list(LATENCY_QUANTILES.values()), accuracy=1000
    )
    return (
        with_site_name(first_attempts, subscribers)
        .where(col("replied_at") >= col("sent_at"))
        .groupBy("site_name")
        .agg(
            F.count("*").alias("reply_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
