"""Parse site replies into request outcomes, state writes and error rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import cache_expression
from wiredesk.functions.json import json_member, json_members, json_record, scalar_text
from wiredesk.functions.text import remove_substrings, to_int
from wiredesk.operators.errors import build_error_rows
from wiredesk.operators.joins import last_per_key
from wiredesk.operators.state import build_field_writes

OK = "ok"
RETRIED = "retried"
FATAL = "fatal"
PENDING = "pending"

POST_KINDS = ("post", "post_update")


def is_success_reply() -> Column:
    """Check whether ``http_code`` is 2xx. A missing response counts as a failure."""
    return col("http_code").between(200, 299).eqNullSafe(True)


def is_accepted() -> Column:
    """Check whether a request's ``outcome`` is a success, on the first attempt or the retry."""
    return col("outcome").isin(OK, RETRIED)


def is_refused() -> Column:
    """Check whether a request's ``outcome`` is fatal, meaning that all attempts failed."""
    return col("outcome") == FATAL


def parse_attempt_replies(replies: DataFrame) -> DataFrame:
    """Select first attempts and retries, and parse ``reply_id`` from the successful replies."""
    return (
        replies.where(col("attempt").isin(1, 2))
        .withColumn(
            "reply_id", when(is_success_reply(), json_member("reply_body", "id"))
        )
        .drop("reply_body", "replied_at")
    )


def attempt_aggregates() -> list[Column]:
    """Return per-request aggregates over the output of ``parse_attempt_replies``.

    The aggregates are insensitive to duplicates and row order.
    """
    attempt = col("attempt")
    successful_attempt = when(is_success_reply(), attempt)
    return [
        F.min(successful_attempt).alias("good_attempt"),
        F.max(attempt).alias("last_attempt"),
        F.max(when(attempt == 1, col("http_code"))).alias("first_code"),
        F.max(when(attempt == 2, col("http_code"))).alias("retry_code"),
        min_by("reply_id", successful_attempt).alias("reply_id"),
        min_by("reply_location", successful_attempt).alias("reply_location"),
    ]


def resolve_attempt_outcomes(summaries: DataFrame) -> DataFrame:
    """Derive ``outcome`` and the final ``attempt`` and ``http_code`` from ``attempt_aggregates``.

    A failed request is retried once, unless it is an upload.
    """
    first_success = col("good_attempt")
    last_attempt = col("last_attempt")
    final_attempt = coalesce(first_success, last_attempt)
    max_attempts = when(col("kind") == "media", 1).otherwise(2)
    return summaries.withColumns(
        {
            "outcome": when(first_success == 1, OK)
            .when(first_success == 2, RETRIED)
            .when(last_attempt >= max_attempts, FATAL)
            .otherwise(PENDING),
            "attempt": final_attempt,
            "http_code": when(final_attempt == 1, col("first_code")).otherwise(
                col("retry_code")
            ),
        }
    ).drop("good_attempt", "last_attempt", "first_code", "retry_code")


def parse_replies_with_reasons(replies: DataFrame) -> DataFrame:
    """Apply ``parse_attempt_replies``, also parsing the site's ``reason`` from failed replies."""
    return parse_attempt_replies(
        replies.withColumn("reason", when(~is_success_reply(), _parse_refusal_reason()))
    )


def with_outcomes(
    requests: DataFrame, parsed_replies: DataFrame, join_key: str
) -> DataFrame:
    """Add each request's outcome, based on its replies.

    ``parsed_replies`` comes from ``parse_replies_with_reasons`` and must include a ``refused_at``
    time. Accepted requests get ``reply_id`` and ``reply_location``. Permanently failed requests
    get ``reason`` and ``refused_at`` from their final reply.
    """
    failure_columns = ("reason", "refused_at")
    latest_values = (max_by(name, "attempt").alias(name) for name in failure_columns)
    summaries = parsed_replies.groupBy(join_key).agg(
        *attempt_aggregates(), *latest_values
    )
    return resolve_attempt_outcomes(
        requests.join(summaries, join_key, "left")
    ).withColumns({name: when(is_refused(), col(name)) for name in failure_columns})


def request_outcomes(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Deduplicate a request log by ``request_id`` and apply ``with_outcomes``."""
    parsed_replies = parse_replies_with_reasons(
        replies.withColumnRenamed("replied_at", "refused_at")
    )
    return with_outcomes(
        requests.dropDuplicates(["request_id"]), parsed_replies, "request_id"
    )


def problem() -> Column:
    """Return an error reason if a request failed permanently or lacks a required id, else null."""
    needs_id = col("kind").isin(*POST_KINDS, "media")
    return when(is_refused(), "refused").when(
        is_accepted() & needs_id & isnull("reply_id"), "accepted_without_id"
    )


def unrecorded(outcomes: DataFrame, id_column: str = "request_id") -> DataFrame:
    """Build error rows for the requests flagged by ``problem``."""
    context_columns = [id_column, "kind", "sub_key", "delivered_key", "http_code"]
    reason = problem()
    return build_error_rows(
        outcomes.where(reason.isNotNull()), "reply", reason, context_columns, "reason"
    )


def join_first_attempts(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Inner-join deduplicated requests to the code and time of their first attempt's reply."""
    sent = requests.select(
        "request_id",
        "sub_key",
        "kind",
        "sent_at",
        length("payload").alias("payload_length"),
    )
    first_replies = replies.where(col("attempt") == 1).select(
        "request_id", "http_code", "replied_at"
    )
    join_keys = ["request_id"]
    return sent.dropDuplicates(join_keys).join(
        first_replies.dropDuplicates(join_keys), join_keys
    )


def with_site_name(
    requests: DataFrame, subscribers: DataFrame, default: str | None = "unknown"
) -> DataFrame:
    """Add the ``site_name`` of each request's subscription, falling back to ``default``."""
    joined = requests.join(
        subscribers.select("sub_key", "site_name"), "sub_key", "left"
    )
    return joined.fillna(default, ["site_name"]) if default else joined


def accepted(outcomes: DataFrame, *kinds: str) -> DataFrame:
    """Return the accepted requests of the given kinds that have a ``reply_id``."""
    return outcomes.where(
        col("kind").isin(*kinds) & is_accepted() & isnotnull("reply_id")
    )


def strip_payloads(requests: DataFrame) -> DataFrame:
    """Extract ``title`` from post payloads, then set ``payload`` to null except for uploads."""
    kind = col("kind")
    title = when(kind.isin(*POST_KINDS), json_member("payload", "title"))
    with_title = requests.withColumn("title", title)
    return with_title.withColumn("payload", when(kind == "media", col("payload")))


def build_delivery_writes(outcomes: DataFrame) -> DataFrame:
    """Build state rows for each accepted post; several requests may write the same field.

    ``outcomes`` must include the ``title`` column added by ``strip_payloads``.
    """

    def null_if_overridden(field: str, column: str) -> Column:
        is_overridden = col("check_field").eqNullSafe(field) & isnotnull("check_value")
        return when(~is_overridden, col(column))

    fields = {"id": "reply_id", "location": "reply_location", "title": "title"}
    return build_field_writes(
        accepted(outcomes, *POST_KINDS),
        "delivered_key",
        {field: null_if_overridden(field, column) for field, column in fields.items()},
        more=F.array(struct("check_field", "check_value")),
        log="site_requests",
        write_id="request_id",
    )


def extract_uploaded_images(outcomes: DataFrame) -> DataFrame:
    """Extract the ``image_key`` and image metadata of each accepted upload to a post."""
    image_fields = json_members("payload", "post_id", "guid", "name")
    uploads = accepted(outcomes, "media").withColumn("image", image_fields)
    return uploads.where(isnotnull("image.post_id")).select(
        keys.image_key("delivered_key", "image.guid").alias("image_key"),
        "request_id",
        col("reply_id").alias("media_id"),
        col("reply_location").alias("media_location"),
        col("image.post_id").alias("post_id"),
        col("image.guid").alias("image_guid"),
        col("image.name").alias("file_name"),
    )


def get_latest_image_records(outcomes: DataFrame) -> DataFrame:
    """Return the latest accepted upload of each image, with its ``upload_count``."""
    uploads = extract_uploaded_images(outcomes)
    record = struct(*uploads.drop("image_key").columns)
    return (
        uploads.groupBy("image_key")
        .agg(
            max_by(record, "request_id").alias("last"), count("*").alias("upload_count")
        )
        .select("image_key", "last.*", "upload_count")
    )


def build_image_writes(
    records: DataFrame, log: str, write_id: str, is_complete: Column | bool = False
) -> DataFrame:
    """Build state rows from ``extract_uploaded_images`` output to prevent duplicate uploads.

    Args:
        is_complete: whether the site has accepted the image's description as well.
    """
    fields = {
        "id": "media_id",
        "location": "media_location",
        "postid": "post_id",
        "guid": "image_guid",
        "name": "file_name",
        "complete": lit(is_complete),
    }
    return build_field_writes(records, "image_key", fields, log=log, write_id=write_id)


def extract_refusal_reasons(replies: DataFrame) -> DataFrame:
    """Return the distinct failed replies with their ``body_class`` and the site's ``reason``."""
    body = col("reply_body")
    failed_replies = replies.where(~is_success_reply()).select(
        "request_id",
        "attempt",
        "http_code",
        when(body.isNull(), "none")
        .when(body.startswith("["), "json")
        .when(body.startswith("<"), "html")
        .otherwise("raw")
        .alias("body_class"),
        _parse_refusal_reason().alias("reason"),
    )
    return failed_replies.distinct()


def parse_site_posts(site_posts: DataFrame) -> DataFrame:
    """Parse the posts read back from the sites into typed rows.

    A body that is not valid JSON with an id gets ``status`` error and keeps only its
    ``rejected_text``. Array elements of an unexpected type are skipped.
    """
    nested_schema = """
        title struct<rendered: string>, categories array<variant>, tags array<variant>,
        meta array<variant>"""
    parsed = site_posts.withColumns(
        {
            "own": json_members("body", "id", "status"),
            "nested": json_record("body", nested_schema),
        }
    )

    def parse_int_array(array: str) -> Column:
        numbers = transform(array, lambda element: to_int(to_json(element)))
        return coalesce(array_compact(numbers), F.array())

    def get_field(element: Column, name: str) -> Column:
        return scalar_text(try_variant_get(element, f"$.{name}", "variant"))

    delivery_meta = F.filter(
        "nested.meta", lambda meta: get_field(meta, "key") == "deliveredStoryKey"
    )
    values = {
        "post_id": col("own.id"),
        "post_status": col("own.status"),
        "title": col("nested.title.rendered"),
        "categories": parse_int_array("nested.categories"),
        "tags": parse_int_array("nested.tags"),
        "delivered_key": get_field(get(delivery_meta, 0), "value"),
    }
    is_post = isnotnull("own.id")
    return parsed.select(
        "read_id",
        "post_location",
        when(is_post, "ok").otherwise("error").alias("status"),
        *(when(is_post, value).alias(name) for name, value in values.items()),
        when(~is_post, col("body")).alias("rejected_text"),
    ).dropDuplicates(["read_id"])


def build_site_post_errors(parsed_posts: DataFrame) -> DataFrame:
    """Build error rows, with the raw text, for the records rejected by ``parse_site_posts``."""
    rejected = parsed_posts.where(col("status") == "error")
    context_columns = ["read_id", "post_location"]
    return build_error_rows(
        rejected, "readback", lit("not_a_post"), context_columns, "rejected_text"
    )


def get_latest_site_posts(parsed_posts: DataFrame) -> DataFrame:
    """Return the latest valid ``parse_site_posts`` record for each ``post_location``."""
    columns = ["post_location", "read_id", "post_id", "title", "delivered_key"]
    valid_posts = parsed_posts.where(col("status") == "ok").select(*columns)
    return last_per_key(valid_posts, ["post_location"], ["read_id"])


@cache_expression
def _parse_refusal_reason() -> Column:
    body = col("reply_body")
    message = json_member(remove_substrings(body, "[", "]"), "message")
    return when(body.startswith("["), message).otherwise(body)
