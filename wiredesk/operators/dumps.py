"""Split feed documents that are too large for a single row, using multiple tasks per document.

A dump is scanned by byte range and stored as parts of at most one Arrow batch. Only each part's
outline, a few tags long, is grouped per dump. The outlines determine each part's frame: an XML
prefix and suffix that let the standard reader parse it (``functions.xml_parts``). Running sums then
assign item positions, and only items that span multiple parts are shuffled for reassembly.
"""

from __future__ import annotations

import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    startswith,
    struct,
    substr,
    transform,
    when,
)

from wiredesk.functions import xml, xml_parts
from wiredesk.functions.text import strip_newlines
from wiredesk.operators.joins import broadcast_or_bloom_join
from wiredesk.sources.raw_files import read_markup
from wiredesk.sources.scratch import materialize

# Pickle by value so that tasks can run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PART_KEY = ("poll_id", "start", "number")
_NAMESPACE_MODES = ("in_namespace", "as_written")


def split_dumps(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each dump's ``is_well_formed`` flag and the items ``feeds.split_polls`` would extract.

    ``dumps`` is a table with one row per ``poll_id``: the file's ``path`` and ``size``, and its
    publisher's ``item_element``, ``item_namespace`` and ``is_reversed``. The items have columns
    ``poll_id``, ``pos`` and ``item_xml``. Each item must fit in a single row.
    """
    paths = [path for (path,) in dumps.select("path").collect()]
    parts = materialize(_parts(read_markup(dumps.sparkSession, paths)))
    part_spans = materialize(
        _find_candidate_spans(parts.where(length("text") > 0), dumps)
    )

    # The scan may drop one byte order mark, but not a second one or a trailing `<`.
    scan_stats = parts.groupBy("poll_id").agg(
        F.sum("bytes").alias("bytes"), F.max("mark").alias("mark")
    )
    dropped_bytes = col("size") - col("bytes")
    is_complete = (dropped_bytes == 0) | (
        (dropped_bytes == len(BOM_UTF8)) & ~col("mark")
    )
    parse_status = part_spans.groupBy("poll_id").agg(
        bool_and(isnotnull("as_written")).alias("parsed")
    )
    validation_results = materialize(
        dumps.join(scan_stats, "poll_id", "left")
        .join(parse_status, "poll_id", "left")
        .select(
            "poll_id",
            (is_complete & col("parsed")).eqNullSafe(True).alias("is_well_formed"),
        )
    )
    item_offsets = _compute_item_offsets(part_spans).join(
        validation_results.where("is_well_formed"), "poll_id", "left_semi"
    )
    return validation_results, _extract_items(part_spans, materialize(item_offsets))


def _is_first_part() -> Column:
    return (col("start") == 0) & (col("number") == 0)


def _parts(fragments: DataFrame) -> DataFrame:
    """Return each part's ``text`` without line breaks, and its original size in ``bytes``."""
    merged = fragments.mapInArrow(
        _merge_item_fragments, "poll_id long, start long, number long, text binary"
    )
    text = when(_is_first_part(), col("text")).otherwise(concat(lit(b"<"), "text"))
    stripped_text = strip_newlines(text.cast("string")).cast("binary")
    has_bom = (_is_first_part() & startswith("text", lit(BOM_UTF8))).alias("mark")
    return merged.select(
        *_PART_KEY, length(text).alias("bytes"), has_bom, stripped_text.alias("text")
    )


def _merge_item_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    byte_range, part_number = None, 0
    for batch in filter(len, batches):
        ranges = np.column_stack([batch["poll_id"], batch["start"]])
        boundaries = 1 + np.flatnonzero((ranges[1:] != ranges[:-1]).any(axis=1))
        for start, end in pairwise([0, *boundaries, len(batch)]):
            previous_range, byte_range = byte_range, ranges[start].tolist()
            part_number = part_number + 1 if byte_range == previous_range else 0
            text = b"<".join(batch["piece"][start:end].to_numpy(zero_copy_only=False))
            values = [[value] for value in (*byte_range, part_number, text)]
            yield pa.record_batch(values, names=[*_PART_KEY, "text"])


def _compute_part_frames(outlined: pa.Table) -> pa.Table:
    """Compute the frames for one dump's parts; they are null from the first malformed part on."""
    sorted_parts = outlined.sort_by([(name, "ascending") for name in _PART_KEY])
    frames = list(xml_parts.iter_part_wrappers(sorted_parts["outlines"].to_pylist()))
    frames += [None] * (len(sorted_parts) - len(frames))
    return sorted_parts.select(_PART_KEY).append_column(
        "frame", pa.array(frames, pa.list_(pa.binary()))
    )


def _find_candidate_spans(parts: DataFrame, dumps: DataFrame) -> DataFrame:
    """Find ``xml.candidate_spans`` in each part for both namespace modes.

    Offsets are relative to the start of the part and may extend beyond its boundaries.
    """
    frames = (
        parts.select(*_PART_KEY, xml.part_outlines("text").alias("outlines"))
        .groupBy("poll_id")
        .applyInArrow(
            _compute_part_frames,
            "poll_id long, start long, number long, frame array<binary>",
        )
        .join(
            dumps.select("poll_id", "item_element", "item_namespace", "is_reversed"),
            "poll_id",
        )
    )
    prefix = col("frame")[0]
    suffix = col("frame")[1]
    candidates = xml.candidate_spans(
        concat(prefix, "text", suffix), "item_element", "item_namespace"
    )

    def to_relative_span(span: Column) -> Column:
        start = span["offset"] - length(prefix)
        return struct(start.alias("first"), (start + span["length"]).alias("end"))

    def overlaps_part(span: Column) -> Column:
        return (span["end"] > 0) & (span["first"] < col("length"))

    def get_overlapping_spans(mode: str) -> Column:
        spans = transform(col("found")[mode], to_relative_span)
        return F.filter(spans, overlaps_part).alias(mode)

    framed = broadcast_or_bloom_join(materialize(frames), parts, *_PART_KEY)
    parsed = framed.withColumns({"found": candidates, "length": length("text")})
    return parsed.select(
        *_PART_KEY,
        "is_reversed",
        "text",
        "length",
        *map(get_overlapping_spans, _NAMESPACE_MODES),
    )


def _selected_spans() -> Column:
    return when(col("by_namespace"), col("in_namespace")).otherwise(col("as_written"))


def _compute_item_offsets(part_spans: DataFrame) -> DataFrame:
    """For each part, return its dump's namespace mode and the count of items starting before it."""
    dump_window = Window.partitionBy("poll_id")
    start_counts = (
        size(F.filter(mode, lambda span: span["first"] >= 0)).alias(mode)
        for mode in _NAMESPACE_MODES
    )
    counts = part_spans.select(*_PART_KEY, *start_counts)
    with_mode = counts.withColumn(
        "by_namespace", F.max("in_namespace").over(dump_window) > 0
    )
    return with_mode.withColumn("starts", _selected_spans()).select(
        *_PART_KEY,
        "by_namespace",
        (
            F.sum("starts").over(dump_window.orderBy(*_PART_KEY[1:])) - col("starts")
        ).alias("earlier"),
        F.sum("starts").over(dump_window).alias("item_count"),
    )


def _extract_items(part_spans: DataFrame, item_offsets: DataFrame) -> DataFrame:
    def extract_fragment(span: Column) -> Column:
        start = greatest(span["first"], lit(0))
        text = substr("text", start + 1, span["end"] - start).cast("string")
        is_whole = (span["first"] >= 0) & (span["end"] <= col("length"))
        return struct(text.alias("item_xml"), is_whole.alias("is_whole"))

    spans = _selected_spans()
    starts_mid_item = (get(spans, 0)["first"] < 0).cast("int")
    document_pos = col("first_item") + col("index")
    reversed_pos = col("item_count") - 1 - document_pos
    pos = when(col("is_reversed"), reversed_pos).otherwise(document_pos).cast("int")
    fragments = (
        broadcast_or_bloom_join(item_offsets, part_spans, *_PART_KEY)
        .withColumn("first_item", col("earlier") - starts_mid_item)
        .select(
            "*",
            posexplode(transform(spans, extract_fragment)).alias("index", "fragment"),
        )
        .select(*_PART_KEY, pos.alias("pos"), "fragment.*")
    )
    sorted_fragments = sort_array(collect_list(struct(*_PART_KEY[1:], "item_xml")))[
        "item_xml"
    ]
    by_item = fragments.where("NOT is_whole").groupBy("poll_id", "pos")
    reassembled = by_item.agg(array_join(sorted_fragments, "").alias("item_xml"))
    return (
        fragments.where("is_whole")
        .select(*reassembled.columns)
        .unionByName(reassembled)
    )
