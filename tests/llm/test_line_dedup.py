"""Test chunk boundaries and deduplication against a line-by-line reference implementation."""

from itertools import pairwise, product

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    create_documents_df,
    split_words,
)
from wiredesk.llm import line_dedup
from wiredesk.llm.line_dedup import remove_repeated_chunks
from wiredesk.llm.queries import deduplicated_lines
from wiredesk.operators.key_filter import DEFAULT_FILTER_KEYS, FILTER_KEYS_SETTING

SPARK_HASH_SEED = 42


def split_into_chunks(text):
    lines = []
    for line in text.split("\n"):
        if lines and not split_words(line):
            lines[-1] += "\n" + line
        else:
            lines.append(line)
    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    # Flip the sign bit so that unsigned hashes sort in the same order as Spark's signed longs.
    rolling_hashes = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 ^ 2**63
        for prev, curr in pairwise([0, *hashes])
    ]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def reference_line_dedup(documents):
    first_end_by_pair = {}
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        chunks = split_into_chunks(row["text"] or "")
        chunk_ids, lines = zip(
            *((n, line) for n, chunk in enumerate(chunks) for line in chunk)
        )
        duplicate_indices = set()
        for i, (current_line, next_line) in enumerate(pairwise(lines)):
            pair = current_line, next_line.partition("\n")[0]
            first_end = first_end_by_pair.setdefault(pair, (row["doc_id"], i + 2))
            if split_words(current_line) and first_end <= (row["doc_id"], i):
                duplicate_indices |= {i, i + 1}
        dropped_indices = (
            duplicate_indices | {0}
            if 1 in duplicate_indices and not split_words(lines[0])
            else duplicate_indices
        )
        text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        updates = {"text": text, "n_chars": len(text)} if duplicate_indices else {}
        affected_chunks = {chunk_ids[i] for i in duplicate_indices}
        yield row | updates | {
            "removed_chunks": len(affected_chunks),
            "removed_lines": len(duplicate_indices),
        }


def generate_passage(seed, num_lines):
    return "\n".join(generate_text(f"{seed}/{line}", 6) for line in range(num_lines))


@pytest.mark.parametrize("filter_keys", [DEFAULT_FILTER_KEYS, 10])
def test_query_matches_reference(spark, corpus_dir, documents, configure, filter_keys):
    configure({FILTER_KEYS_SETTING: filter_keys})
    expected = list(reference_line_dedup(documents))
    assert any(row["removed_chunks"] and row["text"] for row in expected)
    assert_rows(deduplicated_lines(spark, corpus_dir), expected)


def test_removes_duplicate_passage_at_any_offset_and_keeps_surrounding_lines(spark):
    shared = generate_passage("shared", 40)
    texts = [
        f"{generate_passage(n, n + 1)}\n{shared}\n{generate_passage(-n - 1, 3)}"
        for n in range(8)
    ]
    first, *others = collect_rows(
        remove_repeated_chunks(create_documents_df(spark, texts)).orderBy("doc_id")
    )
    assert first["text"] == texts[0]
    for text, row in zip(texts[1:], others):
        removed_lines = set(text.split("\n")) - set(row["text"].split("\n"))
        assert removed_lines <= set(shared.split("\n"))
        assert len(removed_lines) == row["removed_lines"] == 40
    assert preserves_conflicting_columns([first, *others])


def test_fully_removes_short_duplicate_passages_in_any_context(spark):
    texts, expected = [], []
    for case in product(range(2, 9), (0, 1, 4), (0, 1, 5), ("\n", "\n\n")):
        num_shared, num_before, num_after, separator = case
        shared = generate_passage(case, num_shared)
        before = generate_passage((case, "before"), num_before)
        after = generate_passage((case, "after"), num_after)
        original = f"{generate_passage((case, 'top'), 3)}\n{shared}\n{generate_passage((case, 'end'), 2)}"
        texts += [original, separator.join(filter(None, [before, shared, after]))]
        expected += [
            original,
            f"{before}{separator}{after}".lstrip("\n").removesuffix("\n"),
        ]
    result = remove_repeated_chunks(create_documents_df(spark, texts)).orderBy("doc_id")
    assert [row["text"] for row in collect_rows(result)] == expected


def test_handles_duplicates_within_a_document_and_leading_blank_lines(spark):
    cases = [
        ("x\nx\nx", "x\nx\nx"),
        ("y\ny\ny\ny\ny", "y\ny"),
        ("a\nb\nc\na\nb\nd\na", "a\nb\nc\nd\na"),
        ("\n \na\nb\nc", ""),
        ("\n \na\nown\nb\nc", "\n \na\nown"),
    ]
    texts, expected = zip(*cases)
    result = remove_repeated_chunks(create_documents_df(spark, texts)).orderBy("doc_id")
    assert tuple(row["text"] for row in collect_rows(result)) == expected


def test_removes_copied_text_but_keeps_duplicate_rows_and_single_lines(spark):
    spaced = generate_passage(1, 9).replace("\n", "\n \n\n") + "\n"
    single_line = "\nonly one line\n"
    rows = [
        (None, spaced),
        (None, spaced),
        (2, spaced),
        (3, single_line),
        (4, single_line),
        (5, None),
    ]
    ids, texts = zip(*rows)
    result = remove_repeated_chunks(create_documents_df(spark, texts, ids)).orderBy(
        "doc_id"
    )
    assert [row["text"] for row in collect_rows(result)] == [
        spaced,
        spaced,
        "",
        single_line,
        single_line,
        None,
    ]


def test_fingerprint_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", lambda lines: lit(0))
    texts = [generate_passage(1, 9), generate_passage(2, 9), generate_passage(1, 9)]
    result = remove_repeated_chunks(create_documents_df(spark, texts)).orderBy("doc_id")
    assert [row["text"] for row in collect_rows(result)] == [texts[0], texts[1], ""]


def test_fully_removes_duplicate_of_very_long_text(spark):
    text = "\n".join(f"line {number}" for number in range(200_000))
    result = remove_repeated_chunks(create_documents_df(spark, [text, text])).orderBy(
        "doc_id"
    )
    actual = [(row["text"], row["removed_lines"]) for row in collect_rows(result)]
    assert actual == [(text, 0), ("", 200_000)]
