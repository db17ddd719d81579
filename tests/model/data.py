"""Load input tables as lists of dicts, with helpers to parse and normalize their values."""

import hashlib
import json
import re
from collections import defaultdict
from xml.dom import Node, expatbuilder
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

BACKSLASH = "\\"
WHITE_SPACE = " \t\r\n"


class Row(dict):
    """A dict whose entries can be read as attributes."""

    __getattr__ = dict.__getitem__

    def plus(self, **more):
        return Row({**self, **more})


class Data:
    """Expose each table as an attribute, with rows deduplicated and sorted by primary key."""

    def __init__(self, folder):
        self.folder = str(folder)

    def raw(self, table):
        return [
            Row(row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        num_key_cols = {"site_replies": 2, "site_answers": 5}.get(table, 1)
        rows_by_key = {
            tuple(row.values())[:num_key_cols]: row for row in self.raw(table)
        }
        setattr(self, table, [rows_by_key[row_key] for row_key in sorted(rows_by_key)])
        return getattr(self, table)


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        ].append(row)
    return groups


def md5(text):
    return None if text is None else hashlib.md5(text.encode()).hexdigest()


def lower(text):
    return None if text is None else text.lower()


def format_nullable(text):
    return "null" if text is None else text


def build_key(*parts):
    return ":".join(map(format_nullable, parts)).replace("http://", "")


def integer(text):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def normalize_whitespace(text):
    return None if text is None else " ".join(re.findall(r"[^ \t\r\n]+", text))


def remove_line_breaks(text):
    return None if text is None else "".join(c for c in text if c not in "\r\n")


def text_before(text, delimiter):
    return text[: text.index(delimiter)] if delimiter in text else ""


def slugify(text):
    if text is None:
        return None
    text = "".join("-" if c in " \t\r\n\v\f" else c for c in text)
    text = re.sub(
        "-+",
        "-",
        "".join(c for c in text if c.isascii() and (c.isalnum() or c in "-._")),
    )
    return text[:-1] + "_." if re.fullmatch(r"\.[A-Za-z]{2,5}[0-9]*\.", text) else text


def escape_entities(text, keep_controls=False):
    if text is None:
        return None
    parts = []
    for previous, char in zip([None, *text], text):
        if 32 <= ord(char) <= 126 or (keep_controls and ord(char) < 32):
            parts.append(char)
        elif char != previous:
            parts.append(f"&#{8212 if ord(char) == 0xFFFD else ord(char)};")
    result = "".join(parts)
    for replacement, code_points in {
        "'": "0027 2018 2019 201A 201B",
        '"': "201C 201D 201E 201F",
        "-": "2013 2014",
        "...": "2026",
        ">>": "00BB",
        " 1/4": "00BC",
        " 1/2": "00BD",
        " 3/4": "00BE",
    }.items():
        for code_point in code_points.split():
            result = result.replace(f"{BACKSLASH}u{code_point}", replacement)
    return result


def parse_json_int(spelling):
    return spelling if spelling == "-0" else int(spelling)


def parse_json_record(text):
    try:
        value = json.loads(
            text, parse_constant=int, parse_float=str, parse_int=parse_json_int
        )
    except (TypeError, ValueError):
        return {}
    if isinstance(value, list) and value:
        value = value[0]
    return value if isinstance(value, dict) else {}


def to_json_text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def get_json_member(text, name):
    return to_json_text(parse_json_record(text).get(name))


def parse_xml(text):
    """Return the root element, or None if the XML is malformed or has a DOCTYPE."""
    try:
        document = expatbuilder.parseString(text or "", namespaces=False)
    except ExpatError:
        return None
    return None if document.doctype else document.documentElement


def local_name(element):
    return element.tagName.split(":")[-1]


def children(element):
    return [node for node in element.childNodes if node.nodeType == Node.ELEMENT_NODE]


def subtree(element):
    return [
        element,
        *(descendant for child in children(element) for descendant in subtree(child)),
    ]


def find(element, path, attributes=None):
    matches = [element]
    for step in path.split("/"):
        matches = [
            child
            for parent in matches
            for child in children(parent)
            if local_name(child) == step
        ]
    required_attrs = (attributes or {}).items()
    return [
        match
        for match in matches
        if all(match.getAttribute(k) == v for k, v in required_attrs)
    ]


def is_text(node):
    return node.nodeType in (Node.TEXT_NODE, Node.CDATA_SECTION_NODE)


def text_content(node):
    return node.data if is_text(node) else "".join(map(text_content, node.childNodes))


def value(element, path):
    return next(map(text_content, find(element, path)), "")


def attribute(elements, name):
    return elements[0].getAttribute(name) if elements else ""


def detect_change(state, row_key, new_value):
    """Upsert the value into ``state`` and return the change status and previous value."""
    old_value = state.get(row_key)
    state[row_key] = new_value
    return (
        "new" if old_value is None else "same" if old_value == new_value else "updated"
    ), old_value or ""


def filter_changed(rows):
    return [row for row in rows if row.status in ("new", "updated")]
