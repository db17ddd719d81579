"""XML column functions. Malformed documents return null instead of failing the task.

Well-formed means XML 1.0 without a DOCTYPE; undeclared namespace prefixes are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Any
from xml.etree.ElementTree import Element

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, substr, transform, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wiredesk.functions import xml_parts, xml_reader
from wiredesk.functions.columns import ColumnOrName, as_column
from wiredesk.functions.xml_reader import (
    Attribute,
    Field,
    First,
    Record,
    parse_document,
)

# Lets the UDFs run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(xml_reader)
cloudpickle.register_pickle_by_value(xml_parts)

_SPANS_TYPE = "array<struct<offset: int, length: int>>"

# Approximate bytes of XML converted to Python objects at a time, and the overhead added per row.
_SLICE_BYTES = 512 * 1024
_ROW_BYTES = 256


def root_name(document: ColumnOrName) -> Column:
    """Return the local name of the root element."""
    return _apply_document_udf(xml_reader.root_name, "string", document)


def document_stats(document: ColumnOrName) -> Column:
    """Return the document's maximum ``depth``, ``name_length`` and ``attributes`` per element."""
    result_type = "struct<depth: int, name_length: int, attributes: int>"
    return _apply_document_udf(xml_reader.extent, result_type, document)


def element_spans(
    document: ColumnOrName, element: ColumnOrName, namespace: ColumnOrName
) -> Column:
    """Return the UTF-8 byte spans of the outermost elements with the given name.

    Matches by local name in ``namespace`` first, and falls back to the literal tag name if there
    are no matches. Spans are small enough to be stored and shuffled in place of the text.
    """
    return _apply_document_udf(
        xml_reader.element_spans, _SPANS_TYPE, document, element, namespace
    )


def candidate_spans(
    document: ColumnOrName, element: ColumnOrName, namespace: ColumnOrName
) -> Column:
    """Return both candidate lists for ``element_spans``: ``in_namespace`` and ``as_written``."""
    result_type = f"struct<in_namespace: {_SPANS_TYPE}, as_written: {_SPANS_TYPE}>"
    return _apply_document_udf(
        xml_reader.candidate_spans, result_type, document, element, namespace
    )


def part_outlines(part: ColumnOrName) -> Column:
    """Apply ``xml_parts.outlines`` to one part of a document."""
    return _apply_document_udf(xml_parts.outlines, xml_parts.OUTLINES_TYPE, part)


def extract_spans(document_bytes: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the original text of each span. Binary input keeps each slice O(span length)."""
    return transform(
        spans,
        lambda span: substr(document_bytes, span["offset"] + 1, span["length"]).cast(
            "string"
        ),
    )


def read_fields(document: ColumnOrName, **fields: Field) -> Column:
    """Extract a struct of fields in a single parse. Paths are relative to the document node."""
    record = Record.of(**fields)

    def read_record(xml_bytes: bytes | None) -> tuple[Any, ...] | None:
        doc_node = parse_document(xml_bytes)
        return None if doc_node is None else record.read(doc_node)

    return _apply_document_udf(read_record, record.ddl, document)


def read_one_of(
    document: ColumnOrName, records: Sequence[Record], record_index: Column
) -> Column:
    """Read each document with the record at ``record_index``, relative to its root element.

    The result has one field per record, named after its index, and only the selected one is
    populated. Rows with a null index are not parsed and return null.
    """
    union_record = Record(
        tuple((str(index), record) for index, record in enumerate(records))
    )

    def read_record(
        xml_bytes: bytes | None, index: int | None
    ) -> dict[str, Any] | None:
        doc_node = parse_document(xml_bytes)
        return (
            None if doc_node is None else {str(index): records[index].read(doc_node[0])}
        )

    return _apply_document_udf(
        read_record,
        union_record.ddl,
        when(record_index.isNotNull(), as_column(document)),
        record_index,
    )


def xpath_field(xpath: str) -> Field:
    """Build a field for ``read_fields`` that returns the string value of an absolute XPath.

    The abbreviated syntax is supported: ``/`` and ``//`` steps, ``*``, predicates on attributes,
    child text and position, and a final ``/@attribute``. Use ``functions.xpath`` for full XPath.
    """
    match = re.fullmatch(r"(?P<elements>/.+?)(?:/@(?P<attribute>[\w.:-]+))?", xpath)
    if not match:
        raise ValueError(f"not an absolute XPath: {xpath!r}")
    path = "." + match["elements"]
    attribute = match["attribute"]
    try:
        Element("document").findall(path)
    except (SyntaxError, KeyError, TypeError) as error:
        raise ValueError(f"unsupported XPath: {xpath!r}") from error
    return (
        First(f"{path}[@{attribute}]", Attribute(attribute))
        if attribute
        else First(path)
    )


def _apply_document_udf(
    read_fn: Callable[..., Any], ddl: str, document: ColumnOrName, *args: ColumnOrName
) -> Column:
    spark_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(spark_type)

    def read_xml(*columns: pa.Array) -> pa.Array:
        row_sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy() + _ROW_BYTES
        boundaries = 1 + np.flatnonzero(
            np.diff(row_sizes.cumsum(dtype=np.int64) // _SLICE_BYTES)
        )
        # The allocator would otherwise retain buffers from previous batches.
        pa.default_memory_pool().release_unused()
        results = []
        for start, end in pairwise([0, *boundaries.tolist(), len(row_sizes)]):
            values = (column[start:end].to_pylist() for column in columns)
            results.append(pa.array(list(map(read_fn, *values)), arrow_type))
        return pa.concat_arrays(results)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from inlining
    # it into filters on its result, which would parse every document twice.
    udf = arrow_udf(read_xml, spark_type).asNondeterministic()
    return udf(as_column(document).cast("binary"), *args)
