"""Decide, per story and site, whether to make a first delivery, attach another category or skip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import evaluate_once, null, null_to_empty
from wiredesk.functions.text import equals_ignoring_case, hyphenate, to_int
from wiredesk.operators.gates import ERROR, NEW, SAME, UPDATED
from wiredesk.operators.joins import first_per_key, join_without_broadcast, lookup_join
from wiredesk.operators.ordered import running_max, latest, with_running_aggregates
from wiredesk.operators.state import State, build_field_writes, get_stored_records

DELIVERY_CHECK_KEY = ("delivered_key", "check_field")
_CHECK_FIELDS = ("md5", "sequence", "key")


def with_update_check(pairs: DataFrame) -> DataFrame:
    """Add the ``check_field`` and ``check_value`` used for the publisher's change detection.

    ``pairs`` must include the story's ``content_md5`` and ``sequence_text``.
    """
    by_content = equals_ignoring_case("update_check_type", "content")
    by_sequence = equals_ignoring_case("update_check_type", "sequence")
    return pairs.withColumns(
        {
            "check_field": when(by_content, "md5")
            .when(by_sequence, "sequence")
            .otherwise("key"),
            "check_value": when(by_content, col("content_md5"))
            .when(by_sequence, col("sequence_text"))
            .otherwise("value"),
        }
    ).drop("update_check_type", "content_md5", "sequence_text")


def with_stored_delivery(pairs: DataFrame, state: State | None) -> DataFrame:
    """Add each delivery's ``post_id`` and the ``stored_value`` of its check field from state."""
    if state is None:
        return pairs.withColumns({"post_id": null(), "stored_value": null()})
    checks = {f"stored_{field}": field for field in _CHECK_FIELDS}
    stored_value = coalesce(
        *(
            when(col("check_field") == field, col(name))
            for name, field in checks.items()
        )
    )
    records = get_stored_records(state, pairs, "delivered_key", post_id="id", **checks)
    joined = lookup_join(pairs, records, ["delivered_key"])
    return joined.withColumn("stored_value", stored_value).drop(*checks)


def classify_deliveries(
    pairs: DataFrame, order_by: Sequence[str], state: State | None = None
) -> DataFrame:
    """Add ``status``, error ``reason`` and stored ``post_id`` to ``with_update_check`` output.

    Later versions are not posted, so the first delivery's check value remains the baseline.
    One aggregated row per delivery can therefore classify all its pairs without an ordered scan.
    ``pairs`` is read twice, so it should be materialized.
    """
    sort_key = struct(*order_by, "sub_key")
    first_checks = (
        pairs.where(isnotnull("check_value"))
        .groupBy(*DELIVERY_CHECK_KEY)
        .agg(
            F.min(sort_key).alias("first_at"),
            min_by("check_value", sort_key).alias("first"),
        )
    )
    field = col("check_field")
    value = col("check_value")
    baseline = coalesce("stored_value", "first")
    is_new = isnull("stored_value") & (sort_key == col("first_at"))
    has_higher_sequence = to_int(value) > to_int(baseline)
    reason = (
        when(value.isNull(), "no_check_value")
        .when(is_new, None)
        .when(field == "key", "unknown_update_check")
        .when((field == "sequence") & has_higher_sequence.isNull(), "not_an_integer")
    )
    status = (
        when(reason.isNotNull(), ERROR)
        .when(is_new, NEW)
        .when(
            when(field == "md5", value != baseline).otherwise(has_higher_sequence),
            UPDATED,
        )
        .otherwise(SAME)
    )
    return (
        lookup_join(
            pairs, with_stored_delivery(first_checks, state), DELIVERY_CHECK_KEY
        )
        .withColumns({"status": status, "reason": reason})
        .drop("first_at", "first", "stored_value")
    )


def build_check_writes(pairs: DataFrame, log_name: str, write_id_col: str) -> DataFrame:
    """Build state rows that store each pair's check value as the baseline for its delivery."""
    return pairs.select(
        col("delivered_key").alias("state_key"),
        col("check_field").alias("field_name"),
        col("check_value").alias("field_value"),
        lit(log_name).alias("written_by"),
        col(write_id_col).alias("write_id"),
    )


def filter_unattached_categories(
    pairs: DataFrame, order_by: Sequence[str], state: State | None = None
) -> DataFrame:
    """Return the first pair per story, site and category, excluding categories already in state."""
    keyed = pairs.withColumn(
        "category_key", keys.category_key("delivered_key", "catid")
    )
    deduplicated = first_per_key(keyed, ["category_key"], [*order_by, "sub_key"])
    if state is None:
        return deduplicated
    attached = get_stored_records(state, keyed, "category_key", id="id")
    return deduplicated.join(attached, "category_key", "left_anti")


def build_category_writes(
    categories: DataFrame, log_name: str, write_id_col: str
) -> DataFrame:
    """Build state rows that mark each pair's category as attached."""
    key = keys.category_key("delivered_key", "catid")
    fields = {"id": "catid", "name": "catname"}
    return build_field_writes(
        categories, key, fields, log=log_name, write_id=write_id_col
    )


def uploadable_images() -> Column:
    """Return the ``images`` that have a source URL, each with its original index as ``image_no``.

    Images with a GUID are deduplicated by it, keeping the first occurrence.
    """
    indexed = transform(
        "images", lambda image, index: image.withField("image_no", index)
    )

    def deduplicate_by_guid(images: Column) -> Column:
        def is_first(image: Column, index: Column) -> Column:
            guid = image["image_guid"]
            return (null_to_empty(guid) == "") | (
                array_position(images["image_guid"], guid) > index
            )

        return F.filter(images, is_first)

    images_with_url = F.filter(indexed, lambda image: image["source_url"] != "")
    return evaluate_once(images_with_url, deduplicate_by_guid)


def get_images_to_upload(
    first_deliveries: DataFrame,
    posts: DataFrame,
    join_keys: Sequence[str],
    state: State | None = None,
) -> DataFrame:
    """Explode each new post's ``uploadable_images``, excluding GUIDs already in state."""
    images = posts.select(*join_keys, "post_date", inline(uploadable_images()))
    uploads = join_without_broadcast(first_deliveries, images, join_keys).withColumns(
        {
            "featured": col("image_no") == 0,
            "image_key": keys.image_key("delivered_key", "image_guid"),
            "upload_name": hyphenate("file_name"),
        }
    )
    if state is None:
        return uploads
    stored_images = get_stored_records(state, uploads, "image_key", media_id="id")
    return (
        uploads.join(stored_images, "image_key", "left")
        .where((null_to_empty("image_guid") == "") | isnull("media_id"))
        .drop("media_id")
    )


def filter_posted_pairs(pairs: DataFrame, state: State) -> DataFrame:
    """Return the pairs whose story is recorded as posted to the site, adding its ``post_id``."""
    posts = state.under("delivered:").records("delivered_key", post_id="id")
    return lookup_join(
        pairs, posts.where(col("post_id") != ""), ["delivered_key"], "inner"
    )


def filter_recorded_pairs(pairs: DataFrame, state: State | None) -> DataFrame:
    """Filter ``with_update_check`` output to pairs with a stored post and comparable check value."""
    is_comparable = (col("check_field") == "md5") | (
        (col("check_field") == "sequence") & isnotnull(to_int("stored_value"))
    )
    return with_stored_delivery(pairs, state).where(
        is_comparable & (col("post_id") != "") & isnotnull("stored_value")
    )


def accept_updates(pairs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the ``filter_recorded_pairs`` rows that supersede the site's version (``old_value``).

    Each accepted version is posted, so it becomes the baseline for the next.
    """
    by_content = col("check_field") == "md5"
    sequence_number = to_int("check_value")
    # If several strings parse to the highest sequence number, the earliest is the accepted one.
    version = struct(
        sequence_number.alias("number"),
        *((-col(name)).alias(name) for name in order_by),
        col("check_value").alias("text"),
    )
    aggregates = {"last_value": latest("check_value"), "top": running_max(version)}
    old_value = (
        when(by_content, coalesce("last_value", "stored_value"))
        .when(col("top.number") > to_int("stored_value"), col("top.text"))
        .otherwise(col("stored_value"))
    )
    is_update = when(by_content, col("check_value") != col("old_value")).otherwise(
        sequence_number > to_int("old_value")
    )
    return (
        with_running_aggregates(
            pairs, DELIVERY_CHECK_KEY, [*order_by, "sub_key"], aggregates
        )
        .withColumn("old_value", old_value)
        .where(is_update)
        .drop(*aggregates)
    )
