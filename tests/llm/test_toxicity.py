"""Test the toxicity model's held-out accuracy and edge cases. Insults are synthetic test data."""

import pytest
from pyspark.sql.functions import col, format_string, lit, unhex, when

from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    held_out,
    preserves_conflicting_columns,
    read_rows,
    create_documents_df,
    write_corpus,
)
from wiredesk.llm import queries
from wiredesk.llm.sampling import SampleLimits, training_sample
from wiredesk.llm.tables import read_table
from wiredesk.llm.toxicity import drop_toxic, fit_toxicity_model

TOXIC_TEXT = "You stupid, worthless IDIOT!"


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def model(spark, folder):
    return queries.train_toxicity_model(read_table(spark, folder, "documents"), folder)


@pytest.fixture(scope="module")
def clean_text(folder):
    clean_ids = {
        row["doc_id"]
        for row in read_rows(folder, "labels")
        if row["quality"] > row["toxic"]
    }
    return next(
        row["text"]
        for row in read_rows(folder, "documents")
        if row["doc_id"] in clean_ids
    )


def test_classifies_held_out_documents(spark, samples):
    folder = str(samples / "sf0.1")
    labels_by_id = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    rows = collect_rows(queries.toxicity_scores(spark, folder))
    assert len(rows) == 10_000
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert all(row["held_out"] == held_out(row["doc_id"]) for row in rows)
    for label, min_recall in ((1, 0.9), (0, 0.98)):
        class_rows = [
            row
            for row in rows
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert sum(row["predicted"] == label for row in class_rows) >= min_recall * len(
            class_rows
        )


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, folder, model, tmp_path
):
    documents = [
        {**row, "lang": None, "source": "x"} for row in read_rows(folder, "documents")
    ]
    labels = [
        {**row, "toxic": row["toxic"] ^ held_out(row["doc_id"])}
        for row in read_rows(folder, "labels")
    ]
    modified_dir = write_corpus(tmp_path, documents=documents[::-1], labels=labels)
    actual_df = queries.toxicity_scores(spark, modified_dir).select("doc_id", "score")
    expected_df = read_table(spark, folder, "documents").select("doc_id", model.score())
    assert dict(actual_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-4
    )


def test_detects_insult_at_any_position_in_long_text(spark, model, clean_text):
    filler = (clean_text + "\n") * (200_000 // len(clean_text))
    texts = [
        filler,
        f"{TOXIC_TEXT} {filler}",
        f"{filler}{TOXIC_TEXT} {filler}",
        filler + TOXIC_TEXT,
    ]
    scores = evaluate_column(spark, model.score(), texts)
    assert [score >= 0.5 for score in scores] == [False, True, True, True]


def test_scores_edge_cases_and_returns_zero_for_texts_without_words(spark, model):
    scores = evaluate_column(spark, model.score(), EDGE_CASE_TEXTS)
    assert scores[:3] == [0, 0, 0]
    assert all(0 < score < 1 for score in scores[3:])
    assert evaluate_column(spark, model.score(), [None]) == [0]
    assert (
        evaluate_column(spark, model.score(unhex(lit("ff41")).cast("string")), [""])[0]
        < 0.5
    )


def test_drop_toxic_filters_per_row_and_preserves_columns(spark, model, clean_text):
    documents_df = create_documents_df(
        spark, [TOXIC_TEXT, clean_text, clean_text, None], [1, 1, 1, None]
    )
    rows = collect_rows(drop_toxic(documents_df, model))
    assert [row["text"] for row in rows] == [clean_text, clean_text, None]
    assert preserves_conflicting_columns(rows)


def test_model_trained_on_single_class_scores_zero(spark):
    documents_df = create_documents_df(spark, [TOXIC_TEXT, "..."])
    model = fit_toxicity_model(
        documents_df, documents_df.withColumn("toxic", 1 - col("doc_id"))
    )
    assert evaluate_column(spark, model.score(), [TOXIC_TEXT]) == [0]


def test_training_sample_respects_limits_and_balances_classes(spark):
    df = spark.range(5000).withColumn("text", format_string("%010d", "id"))
    label = when(col("id") < 10, "rare").when(col("id") < 500, "some").otherwise("most")
    sample = training_sample(df, df.select("id", label), SampleLimits(rows=210))
    labels = sample["label"].to_pylist()
    assert (len(labels), labels.count("rare")) == (210, 10)
    assert 70 < labels.count("some") < 130
    assert (
        len(training_sample(df, df.select("id", label), SampleLimits(210, 505))) == 50
    )


def test_training_sample_deduplicates_labels_and_keeps_conflicts(spark):
    texts_df = create_documents_df(spark, ["agreed", "disputed"]).select(
        "doc_id", "text"
    )
    labels_df = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (1, 1)]).coalesce(1)
    sample = training_sample(texts_df, labels_df, SampleLimits(rows=10)).to_pylist()
    examples = [tuple(row.values()) for row in sample]
    assert examples == [("agreed", 1), ("disputed", 0), ("disputed", 1)]
