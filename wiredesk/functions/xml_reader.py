"""Per-document XML parsing that runs inside Arrow UDFs.

Spark's ``from_xml`` loses the order of mixed content and cannot return an element's original
text, and the ``xpath`` functions parse once per value and fail the task on a malformed document.
This module instead parses each document once with expat and returns raw values, which column
expressions then clean and assemble. It must not import the rest of the package because it is
pickled by value for the executors.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any, Protocol
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

_TAG_PATTERN = re.compile(rb"""<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")

Span = tuple[int, int]


class Field(Protocol):
    """A value to extract from an element. Paths are ElementTree paths over local names."""

    @property
    def ddl(self) -> str:
        """The Spark type of the value, as a DDL string."""

    def read(self, element: Element) -> Any:
        """Extract the value from ``element``."""


@dataclass(frozen=True)
class Text:
    """All text inside the element, with nested tags stripped."""

    ddl = "string"

    def read(self, element: Element) -> str:
        return "".join(element.itertext())


@dataclass(frozen=True)
class OwnText:
    """The element's first direct text node, excluding text inside child elements."""

    ddl = "string"

    def read(self, element: Element) -> str:
        return element.text or next((child.tail for child in element if child.tail), "")


@dataclass(frozen=True)
class Attribute:
    """An attribute of the element."""

    name: str
    default: str | None = ""
    ddl = "string"

    def read(self, element: Element) -> str | None:
        return element.get(self.name, self.default)


@dataclass(frozen=True)
class First:
    """The value of ``field`` for the first match of ``path``, or ``default`` if nothing matches."""

    path: str
    field: Field = Text()
    default: str | None = ""

    @property
    def ddl(self) -> str:
        return self.field.ddl

    def read(self, element: Element) -> Any:
        matches = _select(element, self.path)
        return self.field.read(matches[0]) if matches else self.default


@dataclass(frozen=True)
class Each:
    """An array of ``field`` values, one per match of ``path``, in document order."""

    path: str
    field: Field = Text()

    @property
    def ddl(self) -> str:
        return f"array<{self.field.ddl}>"

    def read(self, element: Element) -> list[Any]:
        return [self.field.read(match) for match in _select(element, self.path)]


@dataclass(frozen=True)
class Record:
    """A struct of fields extracted from the same element."""

    fields: tuple[tuple[str, Field], ...]

    @classmethod
    def of(cls, **fields: Field) -> Record:
        return cls(tuple(fields.items()))

    @property
    def ddl(self) -> str:
        fields_ddl = ", ".join(f"`{name}`: {field.ddl}" for name, field in self.fields)
        return f"struct<{fields_ddl}>"

    def read(self, element: Element) -> tuple[Any, ...]:
        return tuple([field.read(element) for _, field in self.fields])


def parse_document(document: bytes | None) -> Element | None:
    """Return the document node (the root's parent) without tag prefixes, or None if malformed."""
    builder = TreeBuilder()
    doc_node = builder.start("document", {})
    parser = _create_parser()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    if not _is_well_formed(parser, document):
        return None
    for element in doc_node.iter():
        if ":" in element.tag:
            element.tag = _local_name(element.tag)
    return doc_node


def root_name(document: bytes | None) -> str | None:
    """Return the local name of the root element, or None if the document is malformed."""
    parser = _create_parser()
    names = []

    def handle_root(name: str, _attributes: dict[str, str]) -> None:
        names.append(_local_name(name))
        parser.StartElementHandler = None

    parser.StartElementHandler = handle_root
    return names[0] if _is_well_formed(parser, document) else None


def extent(document: bytes | None) -> tuple[int, int, int] | None:
    """Return the maximum depth, name length and attribute count, or None if malformed."""
    parser = _create_parser()
    tag_stack: list[str] = []
    max_stats = [0, 0, 0]

    def update_stats(name: str, attributes: Collection[str] = ()) -> None:
        node_stats = (
            len(tag_stack),
            max(map(len, [name, *attributes])),
            len(attributes),
        )
        max_stats[:] = map(max, max_stats, node_stats)

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        tag_stack.append(name)
        update_stats(name, attributes)

    parser.StartElementHandler = handle_start
    parser.EndElementHandler = lambda _name: tag_stack.pop()
    parser.ProcessingInstructionHandler = lambda target, _data: update_stats(target)
    return tuple(max_stats) if _is_well_formed(parser, document) else None


def element_spans(
    document: bytes | None, element: str | None, namespace: str | None
) -> list[Span] | None:
    """Return the byte offset and length of each outermost ``element``, or None if malformed.

    Matches by local name in ``namespace`` first. If there are no matches, falls back to the
    literal tag name, including its prefix.
    """
    candidates = candidate_spans(document, element, namespace)
    return candidates and (candidates[0] or candidates[1])


def candidate_spans(
    document: bytes | None, element: str | None, namespace: str | None
) -> tuple[list[Span], list[Span]] | None:
    """Return both candidate lists for ``element_spans``: namespace and literal name matches."""
    parser = _create_parser()
    if not element:
        return ([], []) if _is_well_formed(parser, document) else None
    namespace_spans: list[Span] = []
    literal_spans: list[Span] = []
    attribute_stack: list[dict[str, str]] = []
    offset_stack: list[int] = []

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        attribute_stack.append(attributes)
        if element in name:
            offset_stack.append(parser.CurrentByteIndex)

    def handle_end(name: str) -> None:
        if element in name:
            span = _compute_span(document, offset_stack.pop(), parser.CurrentByteIndex)
            if name == element:
                _add_outermost(literal_spans, span)
            if namespace and _resolve_qname(name, attribute_stack) == (
                namespace,
                element,
            ):
                _add_outermost(namespace_spans, span)
        attribute_stack.pop()

    parser.StartElementHandler = handle_start
    parser.EndElementHandler = handle_end
    return (
        (namespace_spans, literal_spans) if _is_well_formed(parser, document) else None
    )


def _create_parser() -> expat.XMLParserType:
    # The text is already decoded, so override any declared encoding. Namespace processing stays
    # off because items extracted from a feed use prefixes declared only on the feed's root.
    parser = expat.ParserCreate("utf-8")
    parser.StartDoctypeDeclHandler = _reject_doctype
    return parser


def _reject_doctype(*_declaration: object) -> None:
    raise expat.ExpatError("a DOCTYPE could define entities of any size or origin")


def _is_well_formed(parser: expat.XMLParserType, document: bytes | None) -> bool:
    try:
        # NUL is never valid in XML, but near the start it would make expat switch to UTF-16.
        return bool(document and b"\0" not in document and parser.Parse(document, True))
    except expat.ExpatError:
        return False
    finally:
        # Break the handler/parser reference cycle to free the document without waiting for GC.
        parser.StartElementHandler = parser.EndElementHandler = None


def _select(element: Element, path: str) -> list[Element]:
    matches = element.findall(path)
    if len(matches) > 1 and "//" in path:
        unique_matches = set(matches)
        return [
            candidate for candidate in element.iter() if candidate in unique_matches
        ]
    return matches


def _local_name(name: str) -> str:
    return name.rpartition(":")[2]


def _resolve_qname(
    name: str, attribute_stack: list[dict[str, str]]
) -> tuple[str | None, str]:
    prefix, _, local_name = name.rpartition(":")
    xmlns_key = f"xmlns:{prefix}" if prefix else "xmlns"
    uris = (
        scope[xmlns_key] for scope in reversed(attribute_stack) if xmlns_key in scope
    )
    return next(uris, None), local_name


def _compute_span(document: bytes, start: int, end_tag_offset: int) -> Span:
    end = _TAG_PATTERN.match(document, start).end()
    if not document.endswith(b"/>", start, end):
        end = document.index(b">", end_tag_offset) + 1
    return start, end - start


def _add_outermost(spans: list[Span], span: Span) -> None:
    while spans and spans[-1][0] > span[0]:
        spans.pop()
    spans.append(span)
