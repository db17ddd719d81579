"""Mappings from each feed type's XML to story, post and entry columns."""

from wiredesk.mappings.built_in import BUILT_IN
from wiredesk.mappings.feed_types import FeedType, FeedTypes, map_entries, map_stories
from wiredesk.mappings.rules import (
    Rule,
    attribute,
    combine,
    constant,
    each,
    own_text,
    text,
)

__all__ = [
    "BUILT_IN",
    "FeedType",
    "FeedTypes",
    "Rule",
    "attribute",
    "combine",
    "constant",
    "each",
    "map_entries",
    "map_stories",
    "own_text",
    "text",
]
