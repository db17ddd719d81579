"""Wrap each part of a large XML document as a standalone document for parallel parsing.

Every part but the first starts at a ``<``. Once wrapped in the start tags open at that point and
the missing end tags, it parses as it does in the original document, namespaces included.
The document is well-formed if and only if all its wrapped parts are. This module must not
import the rest of the package because it is pickled by value for the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# A `<` is either markup or inside a comment, CDATA section or processing instruction. These are
# the opening and closing delimiters to use for each case at a part boundary.
_SECTION_DELIMITERS = [
    (b"", b""),
    (b"<!--", b"<-->"),
    (b"<![CDATA[", b"<]]>"),
    (b"<?x ", b"<?>"),
]
_TOKEN_PATTERN = re.compile(
    rb"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|(<!--)|(<!\[CDATA\[)|(<\?)"
    rb"""|(?P<tag><(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>)""",
    re.DOTALL,
)
_TAG_NAME_PATTERN = re.compile(rb"</?([^\s/>]*)")
_PLACEHOLDER_ROOT = b"<r/>"


class Outline(NamedTuple):
    """Parser state at the end of a part: the current section type and the unmatched tags."""

    section: int
    closed: int
    opened: list[bytes]
    has_tags: bool


OUTLINES_TYPE = (
    "array<struct<section: int, closed: int, opened: array<binary>, has_tags: boolean>>"
)


def outlines(part: bytes) -> list[Outline | None]:
    """Return one outline per possible starting section, with None where tags are mismatched."""
    return [_build_outline(opener + part) for opener, _ in _SECTION_DELIMITERS]


def iter_part_wrappers(
    part_outlines: Sequence[Sequence[dict | None]],
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each part's prefix and suffix from all ``outlines``, stopping at a malformed part."""
    section, open_tags, has_root = 0, [], False
    for index, outlines_by_section in enumerate(part_outlines):
        if outlines_by_section[section] is None:
            return
        top_level_prefix = _PLACEHOLDER_ROOT if has_root else b" " if index else b""
        prefix = (b"".join(open_tags) or top_level_prefix) + _SECTION_DELIMITERS[
            section
        ][0]
        section, num_closed, opened_tags, has_tags = Outline(
            **outlines_by_section[section]
        )
        open_tags[max(0, len(open_tags) - num_closed) :] = opened_tags
        has_root |= has_tags
        end_tags = b"".join(b"</%b>" % _name(tag) for tag in reversed(open_tags))
        suffix = _SECTION_DELIMITERS[section][1] + (
            end_tags if has_root else _PLACEHOLDER_ROOT
        )
        yield prefix, suffix if index + 1 < len(part_outlines) else b""


def _build_outline(text: bytes) -> Outline | None:
    num_closed, open_tags, has_tags = 0, [], False
    for token in _TOKEN_PATTERN.finditer(text):
        tag = token["tag"]
        if not tag and token.lastindex:
            return Outline(token.lastindex, num_closed, open_tags, has_tags)
        has_tags |= bool(tag)
        if not tag or tag.endswith(b"/>"):
            continue
        if not tag.startswith(b"</"):
            open_tags.append(tag)
        elif not open_tags:
            num_closed += 1
        elif _name(open_tags.pop()) != _name(tag):
            return None
    return Outline(0, num_closed, open_tags, has_tags)


def _name(tag: bytes) -> bytes:
    return _TAG_NAME_PATTERN.match(tag)[1]
