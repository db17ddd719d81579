"""DataFrame helpers for passing input columns through an operator and partitioning its work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from wiredesk.functions.columns import ColumnOrName, as_column


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *kept: str, **derived_columns: ColumnOrName) -> DataFrame:
    """Expand the ``row`` struct and add the given columns, replacing any with the same name."""
    packed_columns = {
        name: col("row")[name] for name in df.schema["row"].dataType.names
    }
    columns = [*packed_columns.items(), *zip(kept, kept), *derived_columns.items()]
    columns_by_name = {
        name.lower(): as_column(value).alias(name) for name, value in columns
    }
    return df.select(*columns_by_name.values())


def repartition_by_key(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Repartition by key with a fixed count so AQE cannot coalesce small, compute-heavy groups."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(num_groups, shuffle_partitions), key)
