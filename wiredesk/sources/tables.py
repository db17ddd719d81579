"""The input tables and their declared schemas.

Three are reference tables with one row per key. The others are event logs, which are ordered by an
ID that increases with arrival and may contain duplicate rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

SCHEMAS = {
    "publishers": """
        pub_key string, originator string, pubid string, url string, cat string, api_url string,
        item_element string, item_out_root string, item_namespace string, re_sort_order string,
        feed_type string, source_name string, source_type string, phase_type string,
        update_check_type string""",
    "subscribers": """
        sub_key string, sub_type string, site_name string, userid string, api_url string,
        catid string, catname string, access_type string""",
    "taxonomy": "tax_key string, tag_id string",
    "feed_polls": "poll_id bigint, pub_key string, fetched_at timestamp_ntz, body string",
    "linked_docs": "fetch_id bigint, url string, fetched_at timestamp_ntz, body string",
    "story_docs": "arrival_id bigint, pub_key string, received_at timestamp_ntz, story_xml string",
    "sightings": """
        sighting_id bigint, gate_key string, kind string, compare_mode string, seen_value string,
        seen_at timestamp_ntz""",
    "state_writes": """
        write_id bigint, state_key string, field_name string, field_value string, op string,
        written_at timestamp_ntz""",
    "site_requests": """
        request_id bigint, sub_key string, kind string, delivered_key string, content_key string,
        feed_key string, endpoint string, payload string, pos int, check_field string,
        check_value string, sent_at timestamp_ntz""",
    "site_replies": """
        request_id bigint, attempt int, http_code int, reply_body string, reply_location string,
        replied_at timestamp_ntz""",
    "site_posts": "read_id bigint, post_location string, read_at timestamp_ntz, body string",
    "failures": """
        failure_id bigint, failed_at timestamp_ntz, host_name string, stage string,
        feed_key string, content_key string, delivered_key string, sub_key string,
        tuple_text string, note_text string, exception_text string""",
    "site_answers": """
        delivered_key string, kind string, seq int, try_no int, attempt int, http_code int,
        reply_body string, reply_location string""",
}

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_PARTITION_BYTES = 256 * 1024


class _InputTable:
    """Descriptor that reads the input table matching its attribute name."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, inputs: InputTables, owner: type) -> DataFrame:
        return self if inputs is None else inputs.read(self._name)


@dataclass(frozen=True)
class InputTables:
    """Input tables, each stored in ``folder`` as a Parquet file or directory ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    publishers = _InputTable()
    subscribers = _InputTable()
    taxonomy = _InputTable()
    feed_polls = _InputTable()
    linked_docs = _InputTable()
    story_docs = _InputTable()
    sightings = _InputTable()
    state_writes = _InputTable()
    site_requests = _InputTable()
    site_replies = _InputTable()
    site_posts = _InputTable()
    failures = _InputTable()
    site_answers = _InputTable()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, ignoring any undeclared columns."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema_ddl}>>))").limit(
        0
    )


def split_by_id_range(
    df: DataFrame, id_column: str, num_splits: int
) -> list[DataFrame]:
    """Split a log into ``num_splits`` consecutive, equal-width ID ranges that cover all its rows."""
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    first_id, id_span = (0, 0) if min_id is None else (min_id, max_id - min_id + 1)
    boundaries = [first_id + id_span * i // num_splits for i in range(num_splits + 1)]
    return [
        df.where(col(id_column).between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate a scan's file size, scaled to its selected columns, without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small scan to use cores that Spark's 4 MB splits would leave idle.

    XML and JSON compress so well that even a few megabytes are expensive to parse. Larger scans
    are returned unchanged to avoid shuffling their text.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_bytes = estimate_scan_bytes(df)
    num_partitions = min(num_cores, file_bytes // _MIN_PARTITION_BYTES)
    should_repartition = (
        num_partitions > 1 and file_bytes <= (num_cores - 1) * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_partitions, id_column) if should_repartition else df
