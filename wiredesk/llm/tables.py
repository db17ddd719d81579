"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wiredesk.sources.tables import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema; undeclared columns are never read."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across cores if it has few splits."""
    table = read_table(spark, data_dir, name)
    return repartition_small_scan(table, table.columns[0])
