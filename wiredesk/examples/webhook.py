"""A subscriber type that receives each new story as a self-contained JSON event.

Use it as ``{**SUBSCRIBER_TYPES, "Other": WEBHOOK}``. No category ID or taxonomy is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, isnotnull, lit

from wiredesk.functions.json import json_object
from wiredesk.operators.joins import join_without_broadcast
from wiredesk.operators.outbox import Deliveries, SubscriberType, to_outbox_requests


def _build_events(deliveries: Deliveries) -> DataFrame:
    order_cols = list(deliveries.order)
    posts_df = deliveries.posts.select(
        *order_cols, "post_date", "post_title", "content", "images"
    )
    payload = json_object(
        story="content_key",
        outlet="source_name",
        section="catname",
        published="post_date",
        headline="post_title",
        html="content",
        subjects="subjects",
        images=F.filter("images.source_url", lambda url: url != ""),
    )
    return to_outbox_requests(
        join_without_broadcast(deliveries.first, posts_df, order_cols),
        order_cols,
        kind=lit("event"),
        endpoint=concat("api_url", lit("events")),
        payload=payload,
        detail="post_title",
        check_field="check_field",
        check_value="check_value",
    )


WEBHOOK = SubscriberType(
    can_serve=lambda: isnotnull("api_url"), build_requests=_build_events
)
