"""The outbox schema (one row per request to send to a site) and the request builder interface."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, md5

from wiredesk.functions.columns import ColumnOrName, as_column, null
from wiredesk.operators.state import State

# Placeholder for the id of a post that is planned but not yet accepted. The sender resolves it from
# the reply to the `post` request with the same delivered_key.
POST_ID_PLACEHOLDER = "{post_id}"
# Placeholder for the id of an image, resolved from the reply to its upload.
MEDIA_ID_PLACEHOLDER = "{media_id}"

# Lineage columns that identify a request's source. Those that do not apply to a row are null.
_ORIGIN_COLUMNS = {
    "poll_id": "long",
    "pos": "int",
    "arrival_id": "long",
    "request_id": "long",
}

_OPTIONAL_COLUMNS = {
    "detail": "string",
    "tags": "array<int>",
    "post_id": "string",
    "check_field": "string",
    "check_value": "string",
    "try_no": "int",
    "step_no": "int",
    "needs_step": "int",
}

_ADDRESS_COLUMNS = ("delivered_key", "content_key", "feed_key")
OUTBOX_COLUMNS = (
    *_ORIGIN_COLUMNS,
    *(
        "sub_key",
        "kind",
        "seq",
        "request_key",
        *_ADDRESS_COLUMNS,
        "endpoint",
        "payload",
    ),
    *_OPTIONAL_COLUMNS,
)


@dataclass(frozen=True)
class Deliveries:
    """The inputs to a subscriber type's request builder.

    Attributes:
        order: the columns that identify a story, in arrival order.
        first: story and subscription pairs in which the story is new to the site.
        further: pairs that add a new ``catid`` to an existing story, with the stored ``post_id``.
        updates: pairs whose story supersedes the post ``post_id``; None if reposting is disabled.
        posts: the post columns of the stories, keyed by ``order``.
        taxonomy: the sites' tags.
        state: the state stored by previous runs, if any.
    """

    order: Sequence[str]
    first: DataFrame
    further: DataFrame
    updates: DataFrame | None
    posts: DataFrame
    taxonomy: DataFrame
    state: State | None


@dataclass(frozen=True)
class SubscriberType:
    """A type of destination system.

    Attributes:
        can_serve: checks that a row of ``subscribers`` has the settings its requests require.
        build_requests: converts deliveries to outbox rows using ``to_outbox_requests``.
    """

    can_serve: Callable[[], Column]
    build_requests: Callable[[Deliveries], DataFrame]


# Keyed by `sub_type`, which is matched case-insensitively.
SubscriberTypes = Mapping[str, SubscriberType]


def to_outbox_requests(
    rows: DataFrame,
    origin_columns: Sequence[str],
    *,
    kind: ColumnOrName,
    endpoint: ColumnOrName,
    payload: ColumnOrName,
    seq: ColumnOrName | None = None,
    request_key: str | None = None,
    **optional_columns: ColumnOrName,
) -> DataFrame:
    """Project rows onto the outbox schema.

    The ``request_key`` column identifies a request and can serve as an idempotency key.

    Args:
        rows: must contain ``sub_key``, ``delivered_key``, ``content_key`` and ``feed_key``.
        origin_columns: the request's source: ``poll_id`` and ``pos``, ``arrival_id`` or
            ``request_id``.
        seq: distinguishes requests with the same kind, origin and subscription; 0 by default.
        request_key: an existing key column to use instead of deriving a key from the origin.
        optional_columns: ``detail``, a short description of the request; ``tags``;
            ``post_id``; ``check_field`` and ``check_value``, to record once a post is accepted;
            ``try_no``, which attempt to post the story to the site this request is or follows.
    """
    if unknown := {*origin_columns, *optional_columns} - {
        *_ORIGIN_COLUMNS,
        *_OPTIONAL_COLUMNS,
    }:
        raise TypeError(f"unknown outbox columns: {sorted(unknown)}")
    seq = lit(0) if seq is None else seq
    natural_key = concat_ws(
        "|", lit(origin_columns[0]), *origin_columns, "sub_key", kind, seq
    )
    values = {
        **{
            name: null(type_)
            for name, type_ in (_ORIGIN_COLUMNS | _OPTIONAL_COLUMNS).items()
        },
        **{name: name for name in (*origin_columns, "sub_key", *_ADDRESS_COLUMNS)},
        **{
            "kind": kind,
            "seq": seq,
            "endpoint": endpoint,
            "payload": payload,
            **optional_columns,
        },
        "request_key": request_key or md5(natural_key),
    }
    return rows.select(
        *(as_column(values[name]).alias(name) for name in OUTBOX_COLUMNS)
    )
