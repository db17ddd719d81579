"""Build WordPress REST API requests as outbox rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    transform,
    when,
)

from wiredesk.functions.columns import ColumnOrName
from wiredesk.functions.json import json_object
from wiredesk.functions.text import encode_entities, to_int
from wiredesk.operators.delivery import get_images_to_upload
from wiredesk.operators.fanout import with_tag_ids
from wiredesk.operators.joins import join_without_broadcast, union_all
from wiredesk.operators.key_filter import bloom_prefilter
from wiredesk.operators.outbox import (
    POST_ID_PLACEHOLDER,
    Deliveries,
    SubscriberType,
    to_outbox_requests,
)
from wiredesk.operators.state import State

# Maps each story-derived JSON field of a post to its source column.
STORY_JSON_FIELDS = {
    "date": "post_date",
    "title": "post_title",
    "content": "content",
    "excerpt": "excerpt",
}

# Maps each meta key used to trace a post's origin to its source column.
META_KEYS = {"feedKey": "feed_key", "deliveredStoryKey": "delivered_key"}

# Image requests in send order: upload, set as featured, update metadata.
IMAGE_KINDS = ("media", "featured", "media_meta")
UPLOAD_SCHEMA = """struct<
    post_id: string, postlocation: string, guid: string, name: string, source: string,
    mimetype: string, caption: string, featured: string, author: string, date: string>"""


def build_first_delivery_requests(
    pairs: DataFrame,
    posts: DataFrame,
    taxonomy: DataFrame,
    order_by: Sequence[str],
    state: State | None = None,
) -> DataFrame:
    """Build the post, media and meta requests for stories that are new to each pair's site."""
    return union_all(
        [
            build_post_requests(pairs, posts, taxonomy, order_by),
            build_media_requests(
                get_images_to_upload(pairs, posts, order_by, state), order_by
            ),
            build_meta_requests(pairs, order_by),
        ]
    )


def build_post_requests(
    pairs: DataFrame,
    posts: DataFrame,
    taxonomy: DataFrame,
    order_by: Sequence[str],
    join_keys: Sequence[str] | None = None,
    **extra_columns: str,
) -> DataFrame:
    """Build requests that create each pair's post, including author, category and tags.

    Args:
        join_keys: the columns used to join ``pairs`` to ``posts``; defaults to ``order_by``.
        extra_columns: additional outbox columns, mapped to their source columns in ``pairs``.
    """
    join_keys = join_keys or order_by
    tagged = with_tag_ids(
        pairs,
        taxonomy,
        *dict.fromkeys([*order_by, *join_keys, *extra_columns.values()]),
        *(
            "sub_key",
            "delivered_key",
            "content_key",
            "feed_key",
            "check_field",
            "check_value",
        ),
        *("api_url", "userid", "catid"),
    )
    payload = json_object(
        **_story_json_fields(),
        author=_encode_for_transport("userid"),
        categories=array(to_int("catid")),
        tags="tags",
    )
    return to_outbox_requests(
        _with_encoded_text(
            tagged, _filter_paired_posts(pairs, posts, join_keys), join_keys
        ),
        order_by,
        kind=lit("post"),
        endpoint=posts_endpoint(),
        payload=payload,
        detail="post_title",
        tags="tags",
        check_field="check_field",
        check_value="check_value",
        **extra_columns,
    )


def build_update_requests(
    pairs: DataFrame, posts: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Build requests that update each pair's post text, leaving categories and tags unchanged.

    Few stories are updates, so the rest are filtered out before any text is shuffled. This reads
    ``pairs`` more than once, so it should be materialized.
    """
    return to_outbox_requests(
        _with_encoded_text(pairs, bloom_prefilter(posts, order_by, pairs), order_by),
        order_by,
        kind=lit("post_update"),
        endpoint=post_endpoint(col("post_id")),
        payload=json_object(id="post_id", **_story_json_fields()),
        detail="post_title",
        post_id="post_id",
        check_field="check_field",
        check_value="check_value",
    )


def build_media_requests(uploads: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build an upload request per ``get_images_to_upload`` row. The sender downloads ``source``."""
    post_id = lit(POST_ID_PLACEHOLDER)
    return to_outbox_requests(
        uploads,
        order_by,
        kind=lit("media"),
        seq="image_no",
        endpoint=media_endpoint(),
        payload=json_object(**upload_json_fields(post_id, post_endpoint(post_id))),
        detail="source_url",
    )


def upload_json_fields(post_id: Column, location: Column) -> dict[str, Column]:
    """Return the JSON fields for a ``get_images_to_upload`` row, matching ``UPLOAD_SCHEMA``."""
    return {
        "post_id": post_id,
        "postlocation": location,
        "guid": col("image_guid"),
        "name": col("upload_name"),
        "source": col("source_url"),
        "mimetype": col("mimetype"),
        "caption": col("caption"),
        "featured": col("featured").cast("string"),
        "author": col("userid"),
        "date": col("post_date"),
    }


def image_request_kinds(image_no: Column) -> Column:
    """Return an image's request kinds in ``IMAGE_KINDS`` order. Only image 0 is featured."""
    kinds = lit(list(IMAGE_KINDS))
    return when(image_no == 0, kinds).otherwise(array_remove(kinds, "featured"))


def build_meta_requests(pairs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build requests that set the ``META_KEYS`` on each pair's new post."""
    return to_outbox_requests(
        explode_meta_keys(pairs, "meta_no"),
        order_by,
        kind=lit("meta"),
        seq="meta_no",
        endpoint=concat(post_endpoint(lit(POST_ID_PLACEHOLDER)), lit("/meta")),
        payload=json_object(key="meta_key", value="meta_value"),
        detail="meta_value",
    )


def build_category_requests(
    pairs: DataFrame, order_by: Sequence[str], seq: str | None = None
) -> DataFrame:
    """Build requests that attach each pair's category to the existing post on its site."""
    return to_outbox_requests(
        pairs,
        order_by,
        kind=lit("category"),
        seq=seq,
        endpoint=category_endpoint(),
        payload=lit("{}"),
        detail="catid",
        post_id="post_id",
    )


def explode_meta_keys(df: DataFrame, position_column: str) -> DataFrame:
    """Explode to one row per ``meta_key`` and ``meta_value``, indexed by ``position_column``."""
    meta = map_from_arrays(lit(list(META_KEYS)), array(*META_KEYS.values()))
    return df.select(
        "*", posexplode(meta).alias(position_column, "meta_key", "meta_value")
    )


def posts_endpoint() -> Column:
    """Return a subscription's endpoint for creating posts."""
    return concat("api_url", lit("posts/"))


def post_endpoint(post_id: Column) -> Column:
    """Return a subscription's endpoint for a single post."""
    return concat(posts_endpoint(), post_id)


def media_endpoint() -> Column:
    """Return a subscription's endpoint for uploading images."""
    return concat("api_url", lit("media/"))


def category_endpoint() -> Column:
    """Return the endpoint that attaches a subscription's category to the post ``post_id``."""
    post_id = coalesce(nullif("post_id", lit("")), lit(POST_ID_PLACEHOLDER))
    return concat(post_endpoint(post_id), lit("/categories/"), "catid")


def _encode_for_transport(text: ColumnOrName) -> Column:
    return encode_entities(text, keep_controls=True)


def _with_encoded_text(
    pairs: DataFrame, posts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join story text to ``pairs``, encoding it once before the join fans it out to each site."""
    texts = transform(array(*STORY_JSON_FIELDS.values()), _encode_for_transport).alias(
        "encoded"
    )
    return join_without_broadcast(
        pairs, posts.select(*join_keys, "post_title", texts), join_keys
    )


def _filter_paired_posts(
    pairs: DataFrame, posts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return posts.join(pairs.select(*join_keys).distinct(), list(join_keys), "left_semi")


def _story_json_fields() -> dict[str, Column]:
    return {
        field: col("encoded")[index] for index, field in enumerate(STORY_JSON_FIELDS)
    }


def _can_serve() -> Column:
    return isnotnull("api_url") & isnotnull(to_int("catid"))


def _build_requests(deliveries: Deliveries) -> DataFrame:
    first_deliveries = deliveries.first
    posts = deliveries.posts
    order_by = deliveries.order
    requests = [
        build_first_delivery_requests(
            first_deliveries, posts, deliveries.taxonomy, order_by, deliveries.state
        ),
        build_category_requests(deliveries.further, order_by),
    ]
    if deliveries.updates is not None:
        requests.append(build_update_requests(deliveries.updates, posts, order_by))
    return union_all(requests)


WORDPRESS = SubscriberType(_can_serve, _build_requests)
