"""String functions built from native Spark expressions. Nulls propagate unless noted otherwise."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    instr,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    trim,
    when,
)

from wiredesk.functions.columns import ColumnOrName, as_column

# Feeds contain Unicode escapes as six literal characters: a backslash, "u" and four hex digits.
# This maps the hex digits of each punctuation escape to its ASCII replacement.
PUNCTUATION_ESCAPES = {
    "0027": "'",
    "00BB": ">>",
    "00BC": " 1/4",
    "00BD": " 1/2",
    "00BE": " 3/4",
    "2013": "-",
    "2014": "-",
    "2018": "'",
    "2019": "'",
    "201A": "'",
    "201B": "'",
    "201C": '"',
    "201D": '"',
    "201E": '"',
    "201F": '"',
    "2026": "...",
}

# Escapes that HTML-safe JSON serializers use for angle brackets.
ANGLE_BRACKET_ESCAPES = {"003c": "<", "003e": ">"}

# In newswire text, the replacement character is nearly always a mis-decoded em dash.
REPLACEMENT_CHARACTER = 0xFFFD
EM_DASH = 0x2014

_UNICODE_ESCAPE_PREFIX = "\\u"


def replace_each(text: ColumnOrName, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal ``(old, new)`` replacements in order."""
    result = as_column(text)
    for old, new in replacements:
        result = replace(result, lit(old), lit(new))
    return result


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove every occurrence of each literal substring, in the given order."""
    return replace_each(text, [(substring, "") for substring in substrings])


def strip_newlines(text: ColumnOrName) -> Column:
    """Remove every CR and LF so that line ending differences do not count as content changes."""
    return remove_substrings(text, "\r", "\n")


def normalize_space(text: ColumnOrName) -> Column:
    """Trim XML whitespace (space, tab, CR, LF) and collapse internal runs to a single space."""
    return trim(regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def to_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def equals_ignoring_case(text: ColumnOrName, expected: str) -> Column:
    """Compare the text to ``expected`` case-insensitively; return false for null."""
    return lower(text).eqNullSafe(expected.lower())


def substring_before(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text before the first ``delimiter``, or ``''`` if it is not found."""
    return left(text, instr(text, delimiter) - 1)


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the text after the first ``delimiter``, or ``''`` if it is not found."""
    position = instr(text, delimiter)
    return when(position == 0, "").otherwise(substr(text, position + len(delimiter)))


def hyphenate(text: ColumnOrName) -> Column:
    """Sanitize a label or file name to ASCII letters, digits, ``.``, ``_`` and single hyphens.

    A name consisting only of a dotted extension gets an underscore for safety (``.php_.``).
    """
    sanitized = regexp_replace(text, r"[^A-Za-z0-9._\s-]+", "")
    hyphenated = regexp_replace(sanitized, r"[\s-]+", "-")
    return regexp_replace(hyphenated, r"\A(\.[A-Za-z]{2,5}[0-9]*)\.\z", "$1_.")


def encode_entities(
    text: ColumnOrName, *, keep_controls: bool = False, collapse_repeats: bool = True
) -> Column:
    """Encode text for ASCII-only transport.

    Code points outside printable ASCII become numeric entities, and the literal escapes in
    ``PUNCTUATION_ESCAPES`` become plain punctuation.

    Args:
        keep_controls: Preserve code points below 32 for a JSON serializer to escape.
        collapse_repeats: Emit a single entity for a run of the same code point.
    """
    ascii_range = r"\x00-\x7E" if keep_controls else r"\x20-\x7E"
    repeat_pattern = r"\1*+" if collapse_repeats else ""
    tokens = regexp_extract_all(
        text, lit(f"[{ascii_range}]++|([^{ascii_range}]){repeat_pattern}"), 0
    )

    def encode_token(token: Column) -> Column:
        code_point = F.ascii(token)
        return (
            when(code_point == REPLACEMENT_CHARACTER, f"&#{EM_DASH};")
            .when(
                ~code_point.between(0 if keep_controls else 0x20, 0x7E),
                concat(lit("&#"), code_point.cast("string"), lit(";")),
            )
            .when(
                token.contains(_UNICODE_ESCAPE_PREFIX),
                _replace_escapes(token, PUNCTUATION_ESCAPES),
            )
            .otherwise(token)
        )

    return array_join(transform(tokens, encode_token), "")


def ascii_markup(text: ColumnOrName) -> Column:
    """Apply ``encode_entities``, then unescape angle brackets."""
    return _replace_escapes(encode_entities(text), ANGLE_BRACKET_ESCAPES)


def escape_for_json(text: ColumnOrName) -> Column:
    """Escape backslashes and double quotes in text whose backslashes may already be escaped."""
    backslashes_escaped = regexp_replace(text, r"\\{1,2}", r"\\\\")
    return regexp_replace(backslashes_escaped, r'\\?"', r'\\"')


def _replace_escapes(text: Column, escapes: Mapping[str, str]) -> Column:
    return replace_each(
        text,
        [
            (_UNICODE_ESCAPE_PREFIX + code, replacement)
            for code, replacement in escapes.items()
        ],
    )
