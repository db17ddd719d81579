"""Test size limits and class balance of training samples."""

from collections import Counter

from tests.llm.corpus import create_documents_df
from wiredesk.llm.sampling import SampleLimits, training_sample, unlabelled_sample


def test_selects_shortest_distinct_texts_within_byte_limit(spark):
    texts = ["ccc", None, "a", "", "bb", "a", "dddd", "far beyond the bound"]
    texts_df = create_documents_df(spark, texts).select("doc_id", "text")
    assert unlabelled_sample(texts_df, SampleLimits(rows=100, text_bytes=9)) == [
        "a",
        "bb",
        "ccc",
    ]


def test_equal_length_texts_do_not_exceed_byte_limit(spark):
    texts_df = create_documents_df(spark, [f"{i:04}" for i in range(50)]).select(
        "doc_id", "text"
    )
    assert len(unlabelled_sample(texts_df, SampleLimits(rows=100, text_bytes=42))) == 10


def test_keeps_all_minority_class_rows(spark):
    texts_df = create_documents_df(spark, [f"text {i}" for i in range(500)]).select(
        "doc_id", "text"
    )
    sample = training_sample(
        texts_df, texts_df.selectExpr("doc_id", "doc_id < 5"), SampleLimits(rows=40)
    )
    assert Counter(sample["label"].to_pylist()) == {True: 5, False: 35}
