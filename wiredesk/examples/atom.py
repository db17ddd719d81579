"""A feed type for plain Atom entries. Use it as ``{**BUILT_IN, "Atom": ATOM}``."""

from wiredesk.functions.text import normalize_space
from wiredesk.functions.xml_reader import Attribute
from wiredesk.mappings import FeedType, attribute, each, text

_TITLE = text("title").then(normalize_space)

ATOM = FeedType(
    story={
        "guid": text("id").then(normalize_space),
        "title": _TITLE,
        "update_test": text("updated"),
        "view_uri": attribute("link[@rel='alternate']", "href"),
        "subjects": each("category", Attribute("term")),
        "post_date": text("updated"),
        "post_title": _TITLE,
        "content": text("content"),
        "excerpt": text("summary"),
    }
)
