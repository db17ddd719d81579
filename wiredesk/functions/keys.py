"""Colon-separated keys that identify feeds, stories and deliveries.

==================================================  =========================================
``feeds:<feed name>``                               a feed
``content:<source type>:<guid>``                    a story, regardless of its source feed
``delivered:<type>:<site>:<outlet>:<content key>``  a story's delivery record for one site
``<delivered key>:category:<catid>``                a category attached to that post
``<delivered key>:image:<guid>``                    an image uploaded for that post
``taxonomy:<type>:<site>:<feed type>:tag:<text>``   a site's tag for a subject
==================================================  =========================================
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from wiredesk.functions.columns import ColumnOrName, as_column
from wiredesk.functions.text import remove_substrings

_CHILD_KEY_PATTERN = r"(?s)\A(.*?):(category|image):"
_GLOB_TOKEN_PATTERN = re.compile(
    r"\[(?P<negated>\^?)(?P<set>[^\]]+)\]|\\(?P<escaped>.)|.", re.DOTALL
)


def _join(*parts: ColumnOrName) -> Column:
    null_placeholder = lit("null")
    return concat_ws(":", *(coalesce(part, null_placeholder) for part in parts))


def make_key(*parts: ColumnOrName) -> Column:
    """Join the parts with ``:``, rendering nulls as ``null`` and removing every ``http://``."""
    return remove_substrings(_join(*parts), "http://")


def feed_name(pub_key: ColumnOrName) -> Column:
    """Return the name that subscriptions use to reference a publisher's feed."""
    return remove_substrings(pub_key, "publishers:", "http://")


def feed_key(pub_key: ColumnOrName) -> Column:
    """Build the key for a publisher's feed."""
    return concat(lit("feeds:"), feed_name(pub_key))


def content_key(source_type: ColumnOrName, guid: ColumnOrName) -> Column:
    """Build the key for a story. GUIDs are unique within a source type."""
    return make_key(lit("content"), source_type, guid)


def delivered_key(
    sub_type: ColumnOrName,
    site_name: ColumnOrName,
    outlet: ColumnOrName,
    story_key: ColumnOrName,
) -> Column:
    """Build a site's delivery record key for the story with content key ``story_key``."""
    return make_key(lit("delivered"), sub_type, site_name, outlet, story_key)


def category_key(delivery_key: ColumnOrName, category_id: ColumnOrName) -> Column:
    """Build the key for a category of a delivered story."""
    return make_key(delivery_key, lit("category"), category_id)


def image_key(delivery_key: ColumnOrName, image_guid: ColumnOrName) -> Column:
    """Build the key for an image of a delivered story."""
    return make_key(delivery_key, lit("image"), image_guid)


def taxonomy_key(
    sub_type: ColumnOrName,
    site_name: ColumnOrName,
    feed_type: ColumnOrName,
    subject: ColumnOrName,
) -> Column:
    """Build the lookup key for a site's subject tag. The subject is preserved verbatim."""
    return _join(lit("taxonomy"), sub_type, site_name, feed_type, lit("tag"), subject)


def key_space(key: ColumnOrName) -> Column:
    """Return the key's namespace: the prefix before its first colon."""
    return substring_index(key, ":", 1)


def delivery_key_kind(key: ColumnOrName) -> Column:
    """Classify ``delivered:`` keys as ``record``, ``category`` or ``image``; null for others."""
    key = as_column(key)
    child_kind = nullif(regexp_extract(key, _CHILD_KEY_PATTERN, 2), lit(""))
    return when(key.startswith("delivered:"), coalesce(child_kind, lit("record")))


def parent_delivery_key(key: ColumnOrName) -> Column:
    """Return the parent delivery key of a category or image key; leave other keys unchanged."""
    key = as_column(key)
    return when(
        key.rlike(_CHILD_KEY_PATTERN), regexp_extract(key, _CHILD_KEY_PATTERN, 1)
    ).otherwise(key)


def matches_glob(key: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire key matches a glob (``*``, ``?``, ``[a-c]``, ``[^a]``, ``\\x``).

    The literal prefix is a separate predicate so that it can be pushed down to the Parquet scan.
    """
    key = as_column(key)
    prefix = re.match(r"[^*?\[\\]*", pattern).group()
    if pattern == prefix + "*":
        return key.startswith(prefix)
    regex = _GLOB_TOKEN_PATTERN.sub(_glob_token_to_regex, pattern)
    return key.startswith(prefix) & key.rlike(rf"(?s)\A{regex}\z")


def _glob_token_to_regex(piece: re.Match[str]) -> str:
    if piece["set"]:
        char_class = "-".join(map(re.escape, piece["set"].split("-")))
        return f"[{piece['negated']}{char_class}]"
    return {"*": ".*", "?": "."}.get(piece[0]) or re.escape(
        piece["escaped"] or piece[0]
    )
