"""Feature engineering for predicting whether a request to a site will fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, greatest, log1p, posexplode, when

from wiredesk.functions.columns import seconds_between
from wiredesk.models.logistic import Examples, smoothed_log_odds
from wiredesk.operators.ordered import running_count_if, latest, with_running_aggregates
from wiredesk.operators.replies import is_success_reply, with_site_name
from wiredesk.sources.scratch import materialize

# Request kinds that are one-hot encoded as features.
WEIGHTED_KINDS = ("post", "post_update", "media", "meta", "category")

# Exponential decay time constant, in seconds, for a recent failure as a signal of an outage.
OUTAGE_LOOKBACK_SECONDS = 3 * 3600


def build_request_examples(
    first_attempts: DataFrame, subscribers: DataFrame
) -> Examples:
    """Build one example per request with a reply, using the request and the site's reply history.

    Send and reply events are ordered by time within each site, so a request's features include
    exactly the replies received before it was sent.
    """
    requests = with_site_name(first_attempts, subscribers).select(
        "request_id",
        "site_name",
        "kind",
        "payload_length",
        (~is_success_reply()).alias("failed"),
        array("sent_at", greatest("sent_at", "replied_at")).alias("moments"),
    )
    events = materialize(requests).select(
        "*", posexplode("moments").alias("step", "moment")
    )
    is_reply = col("step") == 1
    is_failure = col("failed")
    aggregates = {
        "replies": running_count_if(is_reply),
        "refusals": running_count_if(is_reply & is_failure),
        "refused_last": latest(when(is_reply, is_failure)),
        "last_reply_at": latest(when(is_reply, col("moment"))),
    }
    seconds_since_reply = seconds_between("last_reply_at", "moment").cast("double")
    features = [
        smoothed_log_odds("refusals", "replies", prior=0.1, strength=10),
        col("refused_last"),
        when(col("refused_last"), exp(-seconds_since_reply / OUTAGE_LOOKBACK_SECONDS)),
        log1p("payload_length"),
        *(col("kind") == kind for kind in WEIGHTED_KINDS),
    ]
    df = with_running_aggregates(
        events, ["site_name"], ["moment", "step", "request_id"], aggregates
    )
    return Examples.of(
        df.where(~is_reply), ["request_id"], col("moment"), features, is_failure
    )
