"""Map rare spelling variants to frequent words at edit distance 1.

``kernels.edits`` does dense pairwise comparison of word blocks. This module generates the candidate
groups: two words with an edit in one half match in the other half, so each half is used in turn as
a blocking key. Oversized groups are split by bisecting the possible edit range again. This finds
every pair, keeps each group small enough for one task, and scales linearly rather than
quadratically with the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wiredesk.functions.columns import ColumnOrName, as_column, null_to_empty
from wiredesk.llm.kernels.arrays import rebatch_by_key
from wiredesk.llm.kernels.edits import find_single_edit_pairs
from wiredesk.llm.text import lower_ascii, limit_arrow_batch_size
from wiredesk.operators.joins import lookup_join, union_all
from wiredesk.sources.scratch import materialize

LETTER = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH = 7


def extract_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each word in ``text`` of at least ``min_length`` letters.

    A word is a maximal run of letters. Only A-Z are lowercased. Null or empty text yields no rows.
    """
    matches = regexp_extract_all(
        null_to_empty("text"), lit(f"{LETTER}{{{min_length},}}"), 0
    )
    tokens = documents.select("doc_id", explode(matches).alias("run"))
    return tokens.select("doc_id", lower_ascii("run").alias("word"))


def count_vocabulary(
    df: DataFrame,
    word: ColumnOrName = "word",
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
) -> DataFrame:
    """Return each non-null ``word`` and its count ``n``, filtered by minimum length and count."""
    word_counts = df.groupBy(as_column(word).alias("word")).agg(count("*").alias("n"))
    # Use a single predicate: a separate filter on the word would be pushed below the aggregation
    # and evaluate the word expression twice per row.
    return word_counts.where(
        when(F.length("word") >= min_length, col("n")) >= min_count
    )


def group_variants(
    vocabulary: DataFrame,
    min_ratio: int = 10,
    max_group_rows: int = 2048,
    block_rows: int = 32,
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    ``n_near`` is a word's neighbour count. ``form`` is its most frequent neighbour, with ties broken
    by ascending code-point order, provided that neighbour's count ``form_n`` is at least
    ``min_ratio * n``; otherwise both are null. ``root`` is the end of the chain of forms, or the
    word itself if it has no form.

    ``vocabulary`` must have ``word`` and ``n``; other columns are ignored. Counts of duplicate words
    are summed, and null words and words without a positive count are dropped. Words may have any
    length. Empty input produces empty output.

    Args:
        max_group_rows: maximum size of a candidate group before it is split. A group whose words
            differ at only one position is instead bounded by the alphabet size plus one.
        block_rows: number of words on each side of a comparison tile.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    totals = vocabulary.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(totals.where(isnotnull("word") & (col("n") > 0)))
    has_form = col("best_n") >= min_ratio * col("n")
    with_forms = materialize(
        words.join(
            _find_neighbours(words, max_group_rows, block_rows).hint("merge"),
            "word",
            "left",
        ).select(
            "word",
            when(has_form, col("best")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(has_form, col("best_n")).alias("form_n"),
        )
    )
    roots = with_forms.where(isnull("form")).withColumn("root", col("word"))
    grouped = roots.unionByName(
        _resolve_roots(with_forms.where(isnotnull("form")), min_ratio)
    )
    return grouped.select("word", "form", "root", "n", "n_near", "form_n")


def _find_neighbours(
    words: DataFrame, max_group_rows: int, block_rows: int
) -> DataFrame:
    """For words with neighbours, return the neighbour count and the ``best`` one with its count."""
    limit_arrow_batch_size(words.sparkSession)
    per_group = (
        _assign_candidate_groups(words, max_group_rows)
        .repartition("group")
        .sortWithinPartitions("length", "group", desc("n"), "word")
        .mapInArrow(
            partial(_compare_within_groups, block_rows=block_rows),
            "word string, n_near long, best string, best_n long",
        )
    )
    return per_group.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(struct(-col("best_n"), "best"))["best"].alias("best"),
        F.max("best_n").alias("best_n"),
    )


def _assign_candidate_groups(words: DataFrame, max_group_rows: int) -> DataFrame:
    """Assign each word to every candidate ``group`` that may contain a neighbour.

    A group covers the pairs whose longer word has the group's ``length`` and whose first mismatch
    is in ``[start, end)``, so each pair belongs to exactly one group.
    """
    lengths = explode(array(F.length("word"), F.length("word") + 1)).alias("length")
    pending = words.select("*", lengths).withColumns(
        {"start": lit(0), "end": col("length")}
    )
    finalized = []
    while True:
        subgroups = _bisect_groups(pending)
        sizes = subgroups.where(col("end") - col("start") > 1).groupBy("group").count()
        oversized = materialize(
            sizes.where(col("count") > max_group_rows).select("group")
        )
        if oversized.isEmpty():
            return union_all([*finalized, subgroups])
        finalized.append(subgroups.join(oversized, "group", "left_anti"))
        pending = materialize(
            subgroups.join(oversized, "group", "left_semi").drop("group")
        )


def _bisect_groups(members: DataFrame) -> DataFrame:
    start, end = col("start"), col("end")
    middle = shiftright(start + end, 1)

    def make_range(lower: Column, upper: Column) -> Column:
        return struct(lower.alias("start"), upper.alias("end"))

    halves = inline(array(make_range(start, middle), make_range(middle, end)))
    affixes = left("word", start), right("word", col("length") - end)
    return (
        members.select("word", "n", "length", halves)
        .where(start < end)
        .withColumn("group", xxhash64("length", start, end, *affixes))
    )


def _compare_within_groups(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Compare words per group, dropping singletons (the common case) before building matrices."""
    for batch, group_slices in rebatch_by_key(batches, "group"):
        sizes = np.array(
            [group_slice.stop - group_slice.start for group_slice in group_slices]
        )
        members = batch.filter(np.repeat(sizes > 1, sizes))
        lengths = members["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            yield _best_neighbours(
                members.filter(lengths == length), length, block_rows
            )


def _best_neighbours(
    members: pa.RecordBatch, length: int, block_rows: int
) -> pa.RecordBatch:
    """Aggregate pairs locally to avoid shuffling them. Each group must be sorted best first."""
    group, start, end = (members[name].to_numpy() for name in ("group", "start", "end"))
    offsets = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    n_near = np.zeros(len(members), np.int64)
    best = np.full(len(members), len(members))
    words, counts = members["word"], members["n"]
    for *pairs, prefix_len in find_single_edit_pairs(
        words.to_pylist(), length, offsets, block_rows
    ):
        pairs = np.array(pairs)
        group_pairs = pairs[
            :, np.all((start[pairs] <= prefix_len) & (prefix_len < end[pairs]), axis=0)
        ]
        np.add.at(n_near, group_pairs.ravel(), 1)
        np.minimum.at(best, group_pairs.ravel(), group_pairs[::-1].ravel())
    matched = np.flatnonzero(n_near)
    columns = [
        words.take(matched),
        n_near[matched],
        words.take(best[matched]),
        counts.take(best[matched]),
    ]
    return pa.record_batch(columns, names=["word", "n_near", "best", "best_n"])


def _resolve_roots(variants: DataFrame, min_ratio: int) -> DataFrame:
    """Resolve roots by pointer jumping. Counts increase at each hop, which bounds chain length."""
    min_count, max_count = variants.agg(F.min("n"), F.max("form_n")).first()
    resolved = variants.withColumn("root", col("form"))
    stride = 1
    while max_count and min_count * min_ratio ** (stride + 1) <= max_count:
        ancestors = resolved.where(col("n") >= min_count * min_ratio**stride)
        next_roots = ancestors.select(
            col("word").alias("root"), col("root").alias("next")
        )
        updated = lookup_join(resolved, next_roots, ["root"]).withColumn(
            "root", coalesce("next", "root")
        )
        resolved = materialize(updated.drop("next"))
        stride = 2 * stride
    return resolved
