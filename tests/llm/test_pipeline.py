"""End-to-end pipeline tests on a corpus with injected test cases. The toxic text is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)
from wiredesk.llm.tables import read_table
from wiredesk.sources.scratch import materialize

TOXIC, ORIGINAL, COPY, QUOTING, ONE_LINE, NEAR_COPY, EDITED, REPEATED = range(
    5000, 5008
)


@pytest.fixture(scope="module")
def outputs(spark, samples, tmp_path_factory):
    """Return the output rows of each stage, with extra columns injected into every stage's input."""
    labels, documents = (
        read_rows(samples / "sf0.01", name) for name in ("labels", "documents")
    )
    passage = "\n".join(generate_text(f"line {n}", 8) for n in range(30))
    line = generate_text("line", 200)
    toxic_text = f"{line} stupid worthless idiot"
    texts = [
        toxic_text,
        passage,
        passage,
        f"own start\n{passage}\nown end",
        line,
        f"{line} more",
    ]
    texts += [
        passage.replace("\n", " edited\n", 3),
        f"{generate_text('own', 40)}\n{generate_text('lines', 40)}",
    ]
    documents += [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, TOXIC)
    ]
    documents.append(documents[-1])
    input_dir = tmp_path_factory.mktemp("pipeline")
    write_corpus(input_dir, documents=documents + EDGE_CASE_DOCUMENTS, labels=labels)
    results = {}

    def wrap_stage(name, stage):
        def run_stage(spark, docs, sf_dir):
            docs = docs.select(
                "*", *(lit(1).alias(name) for name in CONFLICTING_COLUMNS)
            )
            results[name] = materialize(stage(spark, docs, sf_dir))
            return results[name]

        return name, run_stage

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
        )
        corpus_pipeline.run(spark, str(input_dir))
    return {name: collect_rows(result) for name, result in results.items()}


def texts_by_doc_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_all_stages_except_packing_return_document_schema(outputs):
    assert list(outputs) == [
        "toxicity",
        "line_dedup",
        "near_dedup",
        "mixing",
        "packing",
    ]
    for rows in list(outputs.values())[:-1]:
        assert list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        assert len(texts_by_doc_id(rows)) + (REPEATED in texts_by_doc_id(rows)) == len(
            rows
        )


def test_drops_toxic_documents_and_keeps_clean_ones(outputs, samples):
    retained_texts = texts_by_doc_id(outputs["toxicity"])
    clean_ids = [
        row["doc_id"]
        for row in read_rows(samples / "sf0.01", "labels")
        if not row["toxic"]
    ]
    assert TOXIC not in retained_texts
    assert sum(doc_id in retained_texts for doc_id in clean_ids) >= 0.97 * len(
        clean_ids
    )


def test_line_dedup_removes_duplicate_chunks(outputs):
    rows = {row["doc_id"]: row for row in outputs["line_dedup"]}
    assert rows[ORIGINAL]["text"] == texts_by_doc_id(outputs["toxicity"])[ORIGINAL]
    assert COPY not in rows
    assert (
        rows[QUOTING]["n_chars"]
        == len(rows[QUOTING]["text"])
        < len(rows[ORIGINAL]["text"]) / 3
    )


def test_near_dedup_keeps_one_document_per_group_and_blank_texts(outputs):
    before = texts_by_doc_id(outputs["line_dedup"])
    after = texts_by_doc_id(outputs["near_dedup"])
    assert after.items() < before.items()
    assert (ONE_LINE in after, NEAR_COPY in before, NEAR_COPY in after) == (
        True,
        True,
        False,
    )
    assert {
        row["doc_id"] for row in EDGE_CASE_DOCUMENTS if not split_words(row["text"])
    } <= after.keys()


def test_drops_near_duplicate_shortened_by_line_dedup(outputs):
    before = texts_by_doc_id(outputs["line_dedup"])
    after = texts_by_doc_id(outputs["near_dedup"])
    assert 0 < len(before[EDITED]) < len(before[ORIGINAL]) / 2
    assert (ORIGINAL in after, EDITED in after) == (True, False)


def test_near_dedup_ignores_unrelated_corpus_text_with_same_id(spark, tmp_path):
    duplicates = [
        {"doc_id": doc_id, "text": generate_text("copied", 50)} for doc_id in (1, 2)
    ]
    sf_dir = write_corpus(tmp_path, documents=duplicates)
    unrelated_df = read_table(spark, sf_dir, "documents").withColumn(
        "text", F.hex("doc_id")
    )
    assert (
        corpus_pipeline.deduplicate_documents(spark, unrelated_df, sf_dir).count() == 2
    )


def test_stages_handle_null_empty_and_duplicate_rows_as_documented(outputs):
    blank_texts = {
        row["doc_id"]: row["text"]
        for row in EDGE_CASE_DOCUMENTS
        if not split_words(row["text"])
    }
    unchanged = blank_texts | {REPEATED: texts_by_doc_id(outputs["toxicity"])[REPEATED]}
    for name in ("toxicity", "line_dedup", "near_dedup"):
        assert unchanged.items() <= texts_by_doc_id(outputs[name]).items()
    assert blank_texts.keys().isdisjoint(texts_by_doc_id(outputs["mixing"]))


def test_packs_exactly_the_documents_sampled_by_mixing(outputs):
    before = texts_by_doc_id(outputs["near_dedup"])
    mixed = texts_by_doc_id(outputs["mixing"])
    assert mixed.items() < before.items()
    assert {row["doc_id"] for row in outputs["packing"]} == mixed.keys()
    assert all(len(row["token_ids"]) == 4 * row["length"] for row in outputs["packing"])


def test_empty_corpus_returns_no_sequences(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
