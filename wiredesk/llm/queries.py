"""Queries that run each operator on its full input table with production settings.

Every query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables in ``llm.tables``.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from wiredesk.llm.fill_in_middle import fill_in_middle, restore_text
from wiredesk.llm.html_extraction import fit_block_labeller
from wiredesk.llm.language import fit_language_model
from wiredesk.llm.line_dedup import remove_repeated_chunks
from wiredesk.llm.mixing import MixtureLevel, mix_sources
from wiredesk.llm.near_duplicates import near_duplicate_components
from wiredesk.llm.packing import pack_pieces, tokenize_into_pieces
from wiredesk.llm.quality import fit_ngram_ratios, score_quality
from wiredesk.llm.sampling import is_held_out
from wiredesk.llm.secret_scan import RULES, UNDECODED, find_secrets, format_spans
from wiredesk.llm.tables import read_repartitioned, read_table
from wiredesk.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from wiredesk.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from wiredesk.llm.vector_search import quantize, top_inner_products
from wiredesk.operators.joins import bloom_left_join, bloom_inner_join
from wiredesk.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN = 0
NEIGHBOURS = 5
QUERY_EVERY = 50
INFILLING_SEED = 7

URL_RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
]

# Target mixture. Unlisted sources default to "web"; sources within a language have equal weight.
SOURCES_BY_DOMAIN = {
    "news": ["src10", "src11", "src12", "src13", "src14"],
    "books": ["src15", "src16", "src17"],
    "encyclopedia": ["src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.4, "news": 0.25, "books": 0.2, "encyclopedia": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and flags, using ``quality == 1`` as the trusted set."""
    documents = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    is_trusted = col("quality") == 1
    trusted = (
        read_table(spark, data_dir, "labels")
        .where(is_trusted)
        .select("doc_id", "quality")
    )
    ratios = fit_ngram_ratios(
        bloom_left_join(documents, trusted.distinct(), "doc_id"), is_trusted
    )
    return score_quality(documents, ratios).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and whether it was ``held_out`` from training."""
    model = train_toxicity_model(read_table(spark, data_dir, "documents"), data_dir)
    scored = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and count removals per document."""
    return deduplicate_chunks(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces = tokenize_with_checksums(
        read_repartitioned(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("token_ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was ``held_out`` from training."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~is_held_out())
    )
    documents = read_repartitioned(spark, data_dir, "documents")
    return documents.select("doc_id", model.predict().alias("prediction")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("prediction.language").alias("lang_pred"),
        "prediction.score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret ``spans`` per document, with counts and a digest of the plaintext ones."""
    documents = read_repartitioned(spark, data_dir, "documents")
    plaintext = F.filter(
        "found", lambda x: (F.size(x["encodings"]) == 0) & (x["kind"] != UNDECODED)
    )

    def count_findings(kind: str) -> Column:
        return F.size(F.filter(plaintext, lambda x: x["kind"] == kind)).cast("long")

    return documents.select("doc_id", find_secrets().alias("found")).select(
        "doc_id",
        *(count_findings(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_components(read_repartitioned(spark, data_dir, "documents"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target mixture at the same word count, with at most two epochs."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"), build_target_mixture(), max_epochs=2
    )
    return mixed.withColumn("domain", col("leaf")[0]).drop("leaf")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain ``text``."""
    labeller = fit_block_labeller(read_table(spark, data_dir, "pages"))
    pages = read_repartitioned(spark, data_dir, "pages")
    extracted = pages.select("page_id", "url", labeller.main_text().alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, classifying unmatched URLs from the matched ones."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(urls, URL_RULES).drop("url")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill-in-the-middle split points, with digests of the output and the restored text."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return fill_in_middle(
        documents.select("doc_id", "text"), seed=INFILLING_SEED
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def load_duckdb_sql(query_name: str) -> str:
    """Load the DuckDB equivalent of a query that has a ``.sql`` file in this package."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text("utf-8")


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity_model(documents, labels.where(~is_held_out()))


def deduplicate_chunks(documents: DataFrame) -> DataFrame:
    """Apply ``remove_repeated_chunks`` and recompute ``n_chars`` for modified texts."""
    n_chars = when(col("removed_chunks") > 0, length("text")).otherwise(col("n_chars"))
    return remove_repeated_chunks(documents).withColumn("n_chars", n_chars)


def get_original_texts(documents: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``originals`` that are longer than the current text and contain its first line."""
    size = octet_length("text")
    first_line_hash = xxhash64(substring_index("text", "\n", 1))
    current = documents.select(
        "doc_id", size.alias("size"), first_line_hash.alias("first_line")
    )
    shortened = current.join(
        originals.select("doc_id", size.alias("was")), "doc_id"
    ).where("size < was")
    lookup_keys = materialize(shortened.select("doc_id", "first_line").distinct())
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    joined = bloom_inner_join(lookup_keys, originals.select("doc_id", "text"), "doc_id")
    return materialize(
        joined.where(array_contains(line_hashes, col("first_line"))).drop("first_line")
    )


def build_target_mixture() -> list[MixtureLevel]:
    """Build the hierarchy of mixture weights: domain, then language, then source."""
    domain = lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = when(col("source").isin(sources), name).otherwise(domain)
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(documents, tokenizer_file, END_TOKEN)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))
