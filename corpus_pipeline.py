"""Pipeline that transforms raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication never keeps a toxic document as the canonical
copy. Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables defined in
``wiredesk.llm.tables``. All stages except the last return only the ``documents`` columns. Empty
input produces empty output, and texts are processed in full regardless of length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiredesk.llm import queries
from wiredesk.llm.mixing import mix_sources
from wiredesk.llm.near_duplicates import drop_near_duplicates
from wiredesk.llm.packing import pack_pieces
from wiredesk.llm.tables import read_table
from wiredesk.llm.toxicity import drop_toxic
from wiredesk.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# With a single epoch, the mixture can only be adjusted by downsampling the corpus.
MIX_BUDGET_FRACTION = 0.8


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(
        docs.select(DOCUMENT_COLUMNS), queries.train_toxicity_model(docs, sf_dir)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents left empty as a result.

    Each chunk is kept in the document with the lowest ``doc_id``. Texts that were already null or
    empty are kept. Duplicate rows count as one document, so they get the same edits and are not
    deduplicated against each other.
    """
    is_fully_removed = (col("removed_chunks") > 0) & (col("text") == "")
    deduplicated_df = queries.deduplicate_chunks(docs.select(DOCUMENT_COLUMNS))
    return deduplicated_df.where(~is_fully_removed).select(DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the least ``doc_id`` of each group of near duplicates, with all of its repeated rows.

    A near copy that has lost its shared lines no longer resembles what it copied. So documents that
    were cut are also compared as they were before, and such a copy goes whole. Null texts and those
    without words stay, unless that is what was left of a near copy.
    """
    original_texts_df = queries.get_original_texts(
        docs, read_table(spark, sf_dir, "documents")
    )
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), earlier=original_texts_df
    )


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement, in a seeded order, to approach the target mixture.

    Null texts and texts without words are dropped. A null language or source forms its own group.
    Duplicate rows are sampled together.
    """
    mixed_df = mix_sources(
        docs.select(DOCUMENT_COLUMNS),
        queries.build_target_mixture(),
        share=MIX_BUDGET_FRACTION,
    )
    return mixed_df.select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning ``token_ids``, ``sequence_id`` and ``offset`` per piece.

    A null or empty text yields only the end token. Duplicate rows are each packed. Ties in piece
    length are broken by ascending ``doc_id``.
    """
    return pack_pieces(queries.tokenize_with_checksums(docs))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_to_target),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
