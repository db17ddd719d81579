"""Bucketed Parquet tables that can be joined on their bucket key without being shuffled.

Spark reads bucketing metadata from its catalog. The tables registered here are external tables that
only point to folders, and any session can recreate them. The in-memory catalog is therefore
sufficient, and dropping a table deletes no data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wiredesk.sources.folders import Folder
from wiredesk.sources.scratch import is_local

BUCKETS_SETTING = "spark.wiredesk.stateBuckets"


def default_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count.

    Defaults to the number of shuffle partitions, or to the number of cores in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    default = (
        cores if is_local(spark) else spark.conf.get("spark.sql.shuffle.partitions")
    )
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


def write_bucketed(
    df: DataFrame,
    folder: Folder,
    key: str,
    num_buckets: int,
    partition_columns: Sequence[str],
) -> None:
    """Write to a new folder, with one file sorted by ``key`` per bucket in each partition."""
    table_name = f"wiredesk_writing_{uuid4().hex}"
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name, "parquet", partitionBy=list(partition_columns), path=folder.uri
    )
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def register_bucketed_table(
    spark: SparkSession,
    folder: Folder,
    schema_ddl: str,
    key: str,
    num_buckets: int,
    partition_columns: Sequence[str],
) -> str:
    """Register the folder as a bucketed table if needed and return the table name."""
    definition = f"""({schema_ddl}) USING parquet PARTITIONED BY ({", ".join(partition_columns)})
        CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {_quote_sql_string(folder.uri)}"""
    table_name = f"wiredesk_{hashlib.sha256(definition.encode()).hexdigest()[:32]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
    return table_name


def add_partitions(
    spark: SparkSession,
    table_name: str,
    partitions: Iterable[tuple[Mapping[str, object], Folder]],
) -> None:
    """Register each partition's values and location in the catalog."""
    clauses = []
    for values, folder in partitions:
        spec = ", ".join(
            f"{column} = {_quote_sql_string(value)}" for column, value in values.items()
        )
        clauses.append(f"PARTITION ({spec}) LOCATION {_quote_sql_string(folder.uri)}")
    if clauses:
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(clauses)}")


def _quote_sql_string(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
