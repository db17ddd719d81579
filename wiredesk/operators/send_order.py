"""Partition and sort the outbox for senders, which need each story's requests together and in order.

A delivery is one story on one site. Its request count grows only with that story's images and
categories. Deliveries are independent, so those of a high-volume site are spread across all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    md5,
    row_number,
    when,
    zeroifnull,
)

from wiredesk.functions.columns import null
from wiredesk.operators import followups
from wiredesk.operators.entries import ITEM_ORDER
from wiredesk.operators.outbox import MEDIA_ID_PLACEHOLDER, OUTBOX_COLUMNS
from wiredesk.operators.wordpress import IMAGE_KINDS, UPLOAD_SCHEMA, image_request_kinds

# Send order for the requests of one story and subscription. Images are sent sequentially.
_KINDS_IN_ORDER = ["post", "post_update", *IMAGE_KINDS, "meta", "category"]


def with_image_followups(requests: DataFrame) -> DataFrame:
    """Add the featured-image and image-metadata requests that follow each upload.

    The added requests use ``MEDIA_ID_PLACEHOLDER`` because the upload has no media ID yet.
    """
    kind = col("kind")
    kinds = when(kind == "media", image_request_kinds(col("seq"))).otherwise(
        array(kind)
    )
    upload_columns = {
        "planned_kind": kind,
        "image": when(kind == "media", from_json("payload", UPLOAD_SCHEMA)),
        "media_id": lit(MEDIA_ID_PLACEHOLDER),
    }
    followup_columns = {
        "request_key": md5(concat_ws("|", "request_key", kind)),
        "endpoint": followups.image_endpoint(),
        "payload": followups.image_payload(),
    }
    is_followup = kind != col("planned_kind")
    return (
        requests.withColumns(upload_columns)
        .withColumn("kind", explode(kinds))
        .withColumns(
            {
                c: when(is_followup, value).otherwise(col(c))
                for c, value in followup_columns.items()
            }
        )
        .select(*OUTBOX_COLUMNS)
    )


def assign_step_numbers(
    requests: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Assign each request a ``step_no`` within its delivery and a ``needs_step`` dependency.

    ``needs_step`` is the step that supplies the ID the request needs. The result is partitioned by
    ``delivered_key`` and sorted by step; preserve this layout when writing it.

    Args:
        earlier: ``summarize_steps`` output for previous batches, used to continue the numbering.
    """
    kind, step_no = col("kind"), col("step_no")

    def get_kind_rank(kind_col: Column) -> Column:
        return array_position(lit(_KINDS_IN_ORDER), kind_col)

    stage = get_kind_rank(when(kind.isin(*IMAGE_KINDS), "media").otherwise(kind))
    sort_columns = [*ITEM_ORDER, "sub_key", "stage", "seq", "rank", "request_key"]
    delivery_window = Window.partitionBy("delivered_key").orderBy(*sort_columns)

    def get_latest_step(kind_name: str) -> Column:
        return F.max(when(kind == kind_name, step_no)).over(delivery_window)

    needs_step = when(
        kind.isin("featured", "media_meta"), get_latest_step("media")
    ).when(
        kind.isin("media", "meta", "category"),
        coalesce(get_latest_step("post"), "post_step"),
    )
    if earlier is None:
        requests_with_offsets = requests.withColumns(
            {"steps": null("int"), "post_step": null("int")}
        )
    else:
        requests_with_offsets = requests.join(earlier, "delivered_key", "left")
    return (
        requests_with_offsets.withColumns({"stage": stage, "rank": get_kind_rank(kind)})
        .withColumn(
            "step_no", zeroifnull("steps") + row_number().over(delivery_window) - 1
        )
        .withColumn("needs_step", needs_step)
        # The window ordering matches step order, so reusing it avoids sorting the payloads again.
        .sortWithinPartitions("delivered_key", *sort_columns)
        .select(*OUTBOX_COLUMNS)
    )


def summarize_steps(numbered: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return each delivery's total step count (``steps``) and its latest ``post_step``."""
    step_no = col("step_no")
    post_step = when(col("kind") == "post", step_no).alias("post_step")
    steps_df = numbered.select("delivered_key", (step_no + 1).alias("steps"), post_step)
    steps_df = steps_df if earlier is None else steps_df.unionByName(earlier)
    return steps_df.groupBy("delivered_key").agg(
        *(F.max(c).alias(c) for c in ("steps", "post_step"))
    )
