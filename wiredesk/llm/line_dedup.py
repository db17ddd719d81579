"""Corpus-wide deduplication of multi-line passages using content-defined chunking.

Each text is split into chunks at the local minima of a rolling hash over its line hashes. A
boundary depends only on nearby lines, so a passage is chunked the same way wherever it appears.
Matching whole chunks misses short passages and the ends of longer ones, so every pair of adjacent
lines not contained in a duplicate chunk is also matched. A passage's line pairs cover it entirely.
Fingerprints identify candidate spans, and only those are shuffled for exact comparison. Only
built-in functions are used, and duplicate spans are partially aggregated before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wiredesk.functions.columns import evaluate_once
from wiredesk.llm.frames import pack_row, unpack_row
from wiredesk.llm.text import WORD
from wiredesk.operators.joins import bloom_left_join, lookup_join, bloom_inner_join
from wiredesk.sources.scratch import materialize

# Matches a newline before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"
MIN_CHUNK_LINES = 2
_PAIR_LINES = 2
_COUNT_BITS = 32


def remove_repeated_chunks(
    documents: DataFrame, window_size: int = 2, radius: int = 1
) -> DataFrame:
    """Deduplicate passages of two or more lines, keeping the first by ``doc_id`` and position.

    Returns every row with ``text`` rewritten, and adds or replaces ``removed_lines`` (excluding
    blank lines) and ``removed_chunks`` (chunks with at least one line removed). A single line is
    never removed on its own, and the first occurrence of a line is always kept. Null text stays
    null, and a fully duplicated text becomes empty. Rows with the same ``doc_id`` and ``text`` are
    treated as one document rather than as duplicates, and null ids sort first. Empty input produces
    empty output.

    Args:
        window_size: the number of lines covered by the rolling hash.
        radius: the number of lines on each side over which a boundary's hash must be the minimum.
            Chunks are about ``2 * radius + 1`` lines long.
    """
    texts = documents.select(_document_key(), "text")
    candidates = _find_candidate_spans(texts, window_size, radius)
    duplicates = materialize(_find_duplicate_lines(candidates, texts))
    joined = bloom_left_join(
        documents.select(_document_key(), pack_row()), duplicates, "document"
    )
    text = col("row.text")
    duplicate_indices = col("copied")

    def count_removed_chunks(lines: Column) -> Column:
        return _count_affected_chunks(
            chunk_spans(lines, window_size, radius), duplicate_indices
        )

    removed_chunks = when(
        isnotnull(duplicate_indices),
        evaluate_once(split_lines(text), count_removed_chunks),
    )
    return unpack_row(
        joined,
        text=when(isnull(duplicate_indices), text).otherwise(
            _remove_lines(text, duplicate_indices)
        ),
        removed_chunks=zeroifnull(removed_chunks).cast("long"),
        removed_lines=zeroifnull(array_size(duplicate_indices)).cast("long"),
    )


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping blank lines attached to the preceding line."""
    return split(text, _LINE_BREAK)


def chunk_spans(lines: Column, window_size: int = 2, radius: int = 1) -> Column:
    """Return the zero-based ``first`` line index and the line ``count`` of each chunk."""
    num_lines = size(lines)

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            terms = (
                _rotate_left(zeroifnull(get(line_hashes, index - lag)), lag)
                for lag in range(window_size)
            )
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return transform(line_hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(end: Column) -> Column:
            current = get(hashes, end - 1)
            is_minimum = end.between(MIN_CHUNK_LINES, num_lines - MIN_CHUNK_LINES)
            for distance in range(1, radius + 1):
                is_minimum &= coalesce(
                    current < get(hashes, end - 1 - distance), lit(True)
                )
                is_minimum &= coalesce(
                    current <= get(hashes, end - 1 + distance), lit(True)
                )
            return is_minimum | (end == num_lines)

        return F.filter(sequence(lit(1), num_lines), is_boundary)

    rolling_hashes = evaluate_once(
        transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes
    )
    return evaluate_once(
        evaluate_once(rolling_hashes, find_boundaries), _spans_from_ends
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("digest")).alias("document")


def _fingerprint(lines: Column) -> Column:
    return xxhash64(lines)


def _find_candidate_spans(texts: DataFrame, window_size: int, radius: int) -> DataFrame:
    """Return candidate duplicate ``pairs`` and longer ``chunks`` for each ``document`` with any."""

    def fingerprint_spans(lines: Column) -> Column:
        def has_nonblank_start(span: Column) -> Column:
            return (span["first"] > 0) | lines[0].rlike(WORD)

        def with_hash(span: Column) -> Column:
            return struct(
                span.alias("span"),
                _fingerprint(_slice_lines(lines, span)).alias("hash"),
            )

        chunks = F.filter(
            chunk_spans(lines, window_size, radius), lambda s: s["count"] > _PAIR_LINES
        )
        spans = concat(chunks, _line_pair_spans(_span(lit(0), size(lines))))
        return transform(F.filter(spans, has_nonblank_start), with_hash)

    hashed_spans = materialize(
        texts.where(isnotnull("text")).select(
            "document",
            inline(evaluate_once(split_lines(col("text")), fingerprint_spans)),
        )
    )
    duplicate_hashes = (
        hashed_spans.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    span = col("span")
    is_pair = col("span.count") == _PAIR_LINES
    return materialize(
        lookup_join(hashed_spans, duplicate_hashes, ["hash"], "left_semi")
        .groupBy("document")
        .agg(
            collect_set(when(is_pair, span)).alias("pairs"),
            collect_set(when(~is_pair, span)).alias("chunks"),
        )
    )


def _find_duplicate_lines(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the duplicate line indices, as ``copied``, for each ``document`` with any."""
    spans = col("spans")
    chunks = candidates.select("document", col("chunks").alias("spans")).where(
        size(spans) > 0
    )
    duplicate_chunks = materialize(_drop_first_occurrences(chunks, texts))

    # Pairs inside a duplicate chunk are known duplicates, so their content need not be shuffled.
    covered_pairs = coalesce(flatten(transform(spans, _line_pair_spans)), array())
    pairs = materialize(
        candidates.join(duplicate_chunks.hint("merge"), "document", "left")
        .select("document", _spans_except(col("pairs"), covered_pairs).alias("spans"))
        .where(size(spans) > 0)
    )
    indices = transform(
        spans, lambda s: sequence(s["first"], s["first"] + s["count"] - 1)
    )
    return (
        duplicate_chunks.unionByName(_drop_first_occurrences(pairs, texts))
        .groupBy("document")
        .agg(array_distinct(flatten(collect_list(flatten(indices)))).alias("copied"))
    )


def _drop_first_occurrences(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the sorted ``spans`` that exactly match an earlier, non-overlapping span."""

    def extract_contents(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            content = array_join(_slice_lines(lines, span), "\n")
            return struct(
                _expand_overlapping_span(lines, span).alias("own"),
                content.alias("content"),
            )

        return transform("spans", with_content)

    first_occurrences = (
        bloom_inner_join(candidates, texts, "document")
        .select(
            "document",
            inline(evaluate_once(split_lines(col("text")), extract_contents)),
        )
        .groupBy("content")
        .agg(F.min(struct("document", "own")).alias("first"))
        .groupBy("first.document")
        .agg(flatten(collect_list("first.own")).alias("kept"))
    )
    retained_spans = coalesce("kept", array())
    return (
        candidates.join(first_occurrences, "document", "left")
        .where(size("spans") > size(retained_spans))
        .select("document", _spans_except(col("spans"), retained_spans).alias("spans"))
    )


def _expand_overlapping_span(lines: Column, span: Column) -> Column:
    """Return the span, plus the next pair if it is a pair starting three identical lines.

    The two pairs overlap, so the second does not count as a separate occurrence.
    """
    first, second, third = (get(lines, span["first"] + offset) for offset in range(3))
    overlaps = (
        (span["count"] == _PAIR_LINES)
        & (first == second)
        & (_strip_trailing_blank_lines(second) == _strip_trailing_blank_lines(third))
    )
    next_span = _span(span["first"] + 1, span["count"])
    return when(overlaps, array(span, next_span)).otherwise(array(span))


def _spans_except(spans: Column, excluded: Column) -> Column:
    """Return the spans that are not in ``excluded``, in ascending order.

    Spans are encoded as longs because Spark hashes numbers but would compare structs pairwise.
    """

    def encode_span(span: Column) -> Column:
        return shiftleft(span["first"].cast("long"), _COUNT_BITS) + span["count"]

    def decode_span(encoded: Column) -> Column:
        first = shiftright(encoded, _COUNT_BITS)
        count = encoded % 2**_COUNT_BITS
        return _span(first.cast("int"), count.cast("int"))

    difference = array_except(
        transform(spans, encode_span), transform(excluded, encode_span)
    )
    return transform(sort_array(difference), decode_span)


def _remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at ``indices``. Leading blank lines are dropped with the line after them."""

    def rebuild_text(lines: Column) -> Column:
        drop_leading_blanks = ~lines[0].rlike(WORD) & array_contains(indices, 1)
        retained_indices = array_except(
            sequence(drop_leading_blanks.cast("int"), size(lines) - 1), indices
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    return evaluate_once(split_lines(text), rebuild_text)


def _count_affected_chunks(chunks: Column, indices: Column) -> Column:
    """Count the chunks containing any line in ``indices``. The chunks must cover the whole text."""

    def count_distinct_chunks(chunk_ids: Column) -> Column:
        return size(
            array_distinct(transform(indices, lambda index: get(chunk_ids, index)))
        )

    chunk_ids = transform(
        chunks, lambda chunk: array_repeat(chunk["first"], chunk["count"])
    )
    return evaluate_once(flatten(chunk_ids), count_distinct_chunks)


def _span(first: Column, count: Column) -> Column:
    return struct(first.alias("first"), count.alias("count"))


def _spans_from_ends(ends: Column) -> Column:
    def build_span(end: Column, index: Column) -> Column:
        first = zeroifnull(get(ends, index - 1))
        return _span(first, end - first)

    return transform(ends, build_span)


def _line_pair_spans(span: Column) -> Column:
    starts = array_repeat(span["first"], span["count"] - 1)
    return transform(
        starts, lambda first, offset: _span(first + offset, lit(_PAIR_LINES))
    )


def _slice_lines(lines: Column, span: Column) -> Column:
    """Return the lines of a span, excluding any blank lines after the last one."""
    last_line = _strip_trailing_blank_lines(
        get(lines, span["first"] + span["count"] - 1)
    )
    return concat(
        F.slice(lines, span["first"] + 1, span["count"] - 1), array(last_line)
    )


def _strip_trailing_blank_lines(line: Column) -> Column:
    return substring_index(line, "\n", 1)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
