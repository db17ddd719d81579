"""Test each query's output schema on an empty corpus, and recovery from executor loss."""

import pytest

from tests.compare import assert_rows, collect_rows
from wiredesk.llm import queries

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXPECTED_SCHEMAS = {
    queries.quality_verdicts: """
        doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, log_ratio double, base_failed boolean, kept boolean""",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.deduplicated_lines: f"{DOCUMENT_SCHEMA}, removed_chunks bigint, removed_lines bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.packed_pieces: """
        doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,
        sequence_id bigint, offset bigint""",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.secret_spans: """
        doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,
        spans string""",
    queries.near_duplicate_groups: """
        doc_id bigint, n_shingles bigint, component_id bigint, kept boolean""",
    queries.mixed_corpus: f"{DOCUMENT_SCHEMA}, n_tokens bigint, epoch int, domain string",
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.url_verdicts: """
        page_id bigint, host string, path string, rule string, verdict string, log_ratio double,
        block_score double""",
    queries.infilling_digests: """
        doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint,
        output_sha256 string, restored_sha256 string""",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_corpus_returns_no_rows_with_expected_schema(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert result.dtypes == [
        tuple(column.split()) for column in EXPECTED_SCHEMAS[query].split(",")
    ]
    assert result.collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.near_duplicate_groups, queries.packed_pieces],
)
def test_recomputes_shuffled_result_after_executor_loss(spark, corpus_dir, query):
    result = query(spark, corpus_dir)
    expected = collect_rows(result)
    assert expected

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows(result, expected)
