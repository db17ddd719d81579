"""Strict parsing and compact serialization of the JSON exchanged with sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wiredesk.functions.columns import (
    ColumnOrName,
    as_column,
    cache_expression,
    evaluate_once,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NESTED_VALUE_PATTERN = r"\A[\[{]"

# Captures the text up to the next number the parser might reformat, then the number itself.
_NON_CANONICAL_NUMBER_PATTERN = (
    r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[1-9]\d*+(?![.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
_NON_CANONICAL_PRECHECK_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"


def json_object(**members: ColumnOrName) -> Column:
    """Serialize the members to a compact JSON object in the given order, omitting nulls."""
    record = struct(*(as_column(value).alias(name) for name, value in members.items()))
    return to_json(record, {"ignoreNullFields": "true"})


def json_record(text: ColumnOrName, schema: str) -> Column:
    """Parse the top-level object, or the first element of a top-level array, using ``schema``.

    Returns null unless the entire input is valid JSON. Members with a mismatched type are null.
    """
    text = as_column(text)
    first_element = get(
        from_json(_parse_strict(text), "array<string>", _STRICT_JSON_OPTIONS), 0
    )
    record_text = when(text.rlike(r"\A\s*\["), first_element).otherwise(text)
    return evaluate_once(record_text, lambda record: _parse_strict(record, schema))


@cache_expression
def json_members(text: ColumnOrName, *names: str) -> Column:
    """Extract the named members of ``json_record`` as a struct of strings.

    Missing, null and nested members are null. Numbers keep their formatting (``1.50``, ``1e3``).
    """
    schema = ", ".join(f"`{name}` string" for name in names)
    text = as_column(text)
    rewritten = regexp_replace(text, _NON_CANONICAL_NUMBER_PATTERN, '$1"$2"')
    numbers_quoted = when(
        text.rlike(_NON_CANONICAL_PRECHECK_PATTERN), rewritten
    ).otherwise(text)
    string_record = evaluate_once(
        numbers_quoted, lambda quoted: json_record(quoted, schema)
    )

    # Nested values parse as JSON text, so only strings that look nested need a second, typed parse.
    variant_record = json_record(text, ", ".join(f"`{name}` variant" for name in names))
    serialized = evaluate_once(
        variant_record, lambda record: array(*(to_json(record[n]) for n in names))
    )

    def null_if_nested(value: Column, index: Column) -> Column:
        return when(
            ~(
                value.rlike(_NESTED_VALUE_PATTERN)
                & serialized[index].rlike(_NESTED_VALUE_PATTERN)
            ),
            value,
        )

    values = evaluate_once(
        string_record, lambda record: array(*(record[name] for name in names))
    )
    return evaluate_once(
        transform(values, null_if_nested),
        lambda scalars: struct(
            *(scalars[index].alias(name) for index, name in enumerate(names))
        ),
    )


def json_member(text: ColumnOrName, name: str) -> Column:
    """Extract a single member as a string. See ``json_members``."""
    return json_members(text, name)[name]


def scalar_text(variant: Column) -> Column:
    """Cast a string, number or boolean variant to string; return null if it is null or nested."""
    return when(~to_json(variant).rlike(_NESTED_VALUE_PATTERN), variant.cast("string"))


def _parse_strict(text: Column, schema: str | None = None) -> Column:
    """Parse one JSON value as a struct of ``schema``, or as a string if no schema is given.

    Returns null on trailing content, which Spark's parser would silently ignore. To detect it, the
    input is wrapped in an array and followed by a sentinel containing its hash. The input is valid
    if and only if the sentinel is parsed as the second element.
    """
    digest = xxhash64(text)
    sentinel = concat(lit('{"_end":'), digest, lit("}"))
    element_type = f"struct<{schema}, _end: bigint>" if schema else "string"
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))

    def unwrap(elements: Column) -> Column:
        second = get(elements, 1)
        return when(
            second["_end"] == digest if schema else second == sentinel, get(elements, 0)
        )

    return evaluate_once(
        from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS), unwrap
    )
