"""Test language identification: held-out accuracy, full-text pooling and edge cases."""

from dataclasses import replace

import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    held_out,
    read_rows,
    write_corpus,
)
from wiredesk.llm.language import fit_language_model
from wiredesk.llm.queries import document_languages
from wiredesk.llm.sampling import is_held_out
from wiredesk.llm.tables import read_table

UNKNOWN_LANGUAGE_RESULT = {"language": "und", "score": 0, "probabilities": {}}


@pytest.fixture(scope="module")
def labelled(samples):
    return read_rows(samples / "sf0.01", "documents")


@pytest.fixture(scope="module")
def model(spark, samples):
    return fit_language_model(
        read_table(spark, samples / "sf0.01", "documents").where(~is_held_out())
    )


def test_predicts_held_out_languages_without_label_leakage(spark, labelled, tmp_path):
    masked_docs = [
        {**row, "lang": "xx"} if held_out(row["doc_id"]) else row for row in labelled
    ]
    rows = collect_rows(
        document_languages(spark, write_corpus(tmp_path, documents=masked_docs))
    )
    languages = {row["doc_id"]: row["lang"] for row in labelled}
    assert sorted(row["doc_id"] for row in rows) == sorted(languages)
    assert {row["lang_pred"] for row in rows} <= {*languages.values(), "und"}
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(is_correct) == sum(map(held_out, languages))
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_probabilities_are_pooled_over_the_whole_text(spark, model, labelled):
    def build_text(language, num_bytes):
        text = "\n".join(row["text"] for row in labelled if row["lang"] == language)
        return text.encode()[:num_bytes].decode(errors="ignore")

    mixed_text = build_text("en", 50_000) + build_text("de", 150_000)
    (prediction,) = evaluate_column(spark, model.predict(), [mixed_text])
    assert prediction["language"] == "de"
    expected = {"de": 0.75, "en": 0.25, "es": 0, "fr": 0}
    assert prediction["probabilities"] == pytest.approx(expected, abs=0.05)

    labels, *empty_text_labels = evaluate_column(
        spark, model.label_bytes(), [mixed_text, "", None]
    )
    assert (len(labels), empty_text_labels) == (len(mixed_text.encode()), [[], []])
    assert labels[:50_000].count("en") + labels[50_000:].count("de") > 0.95 * len(
        labels
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_column(spark, model.predict(), EDGE_CASE_TEXTS * 2)
    for text, prediction in zip(EDGE_CASE_TEXTS * 2, predictions):
        assert (prediction == UNKNOWN_LANGUAGE_RESULT) != any(
            char.isalpha() for char in text or ""
        )
    scores = [prediction["score"] for prediction in predictions]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-5
    )


def test_all_texts_are_undetermined_without_training_labels(spark, tmp_path):
    sf_dir = write_corpus(
        tmp_path, documents=[{"doc_id": n, "text": "a text"} for n in range(9)]
    )
    assert {row.lang_pred for row in document_languages(spark, sf_dir).collect()} == {
        "und"
    }


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(
        model, weights={name: 0 * weight for name, weight in model.weights.items()}
    )
    (prediction,) = evaluate_column(spark, zero_weight_model.predict(), ["any text"])
    assert (prediction["language"], prediction["score"]) == ("de", 0.25)
