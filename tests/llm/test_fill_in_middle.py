"""Test fill-in-the-middle against Python and SQL reference implementations and by round trip."""

import hashlib
import re

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    create_documents_df,
)
from wiredesk.llm.fill_in_middle import (
    CHARACTER,
    LINE,
    WORD,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from wiredesk.llm.queries import load_duckdb_sql, infilling_digests

TEXTS = [
    *EDGE_CASE_TEXTS,
    "\n",
    "\n\nends with a break\n",
    "a\r\nb\rc\x85d\u2028e\n🌧\n🌧",
    "$1 \\ $0 \\E\n${name}\n%s",
    "holds <M> a\nsentinel",
    "S>\n<\n<P\n<M",
]
ADDED_COLUMNS = ["n_units", "form", "output", "prefix_chars", "middle_chars"]


def reference_fill_in_middle(
    doc_id, text, unit=LINE, seed=0, percent=100, marks=("<P>", "<S>", "<M>")
):
    text, hash_key = text or "", f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(hash_key.encode()).hexdigest()
    units = re.findall(unit, text, re.ASCII)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in marks)
        or draws[2] % 100 >= percent
    ):
        return dict(
            zip(ADDED_COLUMNS, [len(units), "plain", text, None, None]), doc_id=doc_id
        )
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, s, m = (
        sentinel + part for sentinel, part in zip(marks, (prefix, suffix, middle))
    )
    form, output = ("spm", s + p + m) if draws[3] % 100 < 50 else ("psm", p + s + m)
    return dict(
        zip(ADDED_COLUMNS, [len(units), form, output, len(prefix), len(middle)]),
        doc_id=doc_id,
    )


@pytest.mark.parametrize("unit", [LINE, WORD, CHARACTER])
def test_edge_case_texts_match_reference_and_round_trip(spark, unit):
    texts = TEXTS * 6
    result = fill_in_middle(create_documents_df(spark, texts), unit, seed=3, percent=80)
    expected = [
        reference_fill_in_middle(*row, unit, seed=3, percent=80)
        for row in enumerate(texts)
    ]
    assert_rows(result.select("doc_id", *ADDED_COLUMNS), expected)
    rows = collect_rows(result.withColumn("restored", restore_text("output", "form")))
    assert all(row["restored"] == (row["text"] or "") for row in rows)
    assert {row["form"] for row in rows} == {"plain", "psm", "spm"}
    assert preserves_conflicting_columns(rows)


def test_million_line_text_does_not_overflow_stack(spark):
    text = "x\n" * 1_000_000
    result = fill_in_middle(create_documents_df(spark, [text]))
    assert_rows(
        result.select("doc_id", *ADDED_COLUMNS), [reference_fill_in_middle(0, text)]
    )


def test_handles_null_negative_and_duplicate_ids_and_overwrites_output_columns(spark):
    ids, text = [None, -7, 5, 5], "a\nb\nc\nd\ne"
    result = fill_in_middle(
        create_documents_df(spark, [text] * 4, ids).withColumn("Form", lit(1))
    )
    assert_rows(
        result.select("doc_id", *ADDED_COLUMNS),
        [reference_fill_in_middle(doc_id, text) for doc_id in ids],
    )


def test_sentinels_support_special_characters(spark):
    marks = ("[$1\\p]", "7|suffix)", "<fim middle>")
    sentinels, texts = Sentinels(*marks), TEXTS[-6:]
    result = fill_in_middle(create_documents_df(spark, texts), sentinels=sentinels)
    expected = [
        {**reference_fill_in_middle(*row, marks=marks), "restored": row[1]}
        for row in enumerate(texts)
    ]
    restored = restore_text("output", "form", sentinels).alias("restored")
    assert_rows(result.select("doc_id", *ADDED_COLUMNS, restored), expected)


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>"), ("", "<S>"), ("|P|", "<S>"), ("<P>", ">S)")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_query_matches_duckdb_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        cursor = connection.execute(load_duckdb_sql("infilling_digests"))
        columns = [column[0] for column in cursor.description]
        expected = [dict(zip(columns, row)) for row in cursor.fetchall()]
    result = infilling_digests(spark, corpus_dir)
    assert result.columns == columns
    assert_rows(result, expected)


def test_plan_evaluates_each_regex_once_without_shuffle_or_python_udf(
    spark, corpus_dir
):
    result = fill_in_middle(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("regexp_replace("), plan.count("regexp_extract_all(")) == (1, 1)
    assert not re.search("Exchange|Python", plan)
