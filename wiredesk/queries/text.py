"""Queries that encode and escape text for transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull

from wiredesk.functions.json import json_members
from wiredesk.functions.text import ascii_markup, encode_entities, escape_for_json
from wiredesk.sources.tables import InputTables, repartition_small_scan


def entity_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each story's text as printable ASCII, using numeric entities for other characters."""
    story_docs = repartition_small_scan(
        InputTables(spark, data_dir).story_docs, "arrival_id"
    )
    return story_docs.dropDuplicates(["arrival_id"]).select(
        "arrival_id", encode_entities("story_xml").alias("encoded_text")
    )


def payload_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's caption or content as ASCII markup and as JSON-escaped text."""
    requests = repartition_small_scan(
        InputTables(spark, data_dir).site_requests, "request_id"
    )
    texts = (
        requests.withColumn("members", json_members("payload", "caption", "content"))
        .select(
            "request_id", coalesce("members.caption", "members.content").alias("text")
        )
        .dropDuplicates(["request_id"])
    )
    return texts.where(isnotnull("text")).select(
        "request_id",
        ascii_markup("text").alias("ascii_text"),
        escape_for_json("text").alias("quoted_text"),
    )
