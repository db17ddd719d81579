"""Skew-tolerant joins and per-key row selection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wiredesk.operators.key_filter import split_by_bloom_filter, bloom_prefilter
from wiredesk.sources.broadcasts import (
    MAX_ESTIMATED_BROADCAST_BYTES,
    get_broadcast_threshold,
    adaptive_broadcasts,
)
from wiredesk.sources.scratch import materialize
from wiredesk.sources.tables import estimate_scan_bytes

# `salted_join` uses one salt per MATCHES_PER_SALT right-side rows, for up to MAX_SALTED_KEYS keys.
MATCHES_PER_SALT = 16
MAX_SALTS = 1024
MAX_SALTED_KEYS = 50_000

# To avoid shuffling a large table, a broadcast may decompress to this multiple of Spark's limit.
_MAX_COMPRESSION_RATIO = 4
_FIELD_BYTES = 8


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table aggregated by those keys.

    Spark broadcasts the lookup if its runtime size allows, and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle, which is
    not the case if the lookup was just aggregated by the join key. Null-safe equality hashes the
    key differently from the aggregation, forcing a separate shuffle on each side.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_without_broadcast(
    df: DataFrame, documents: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``documents`` with a sort-merge hint so the documents are never broadcast.

    Spark estimates strings at 20 bytes when planning a join, and would broadcast whole articles.
    """
    return df.join(documents.hint("merge"), list(on), how)


def broadcast_or_bloom_join(
    lookup: DataFrame, documents: DataFrame, *on: str
) -> DataFrame:
    """Broadcast-join the narrow ``lookup`` table if it fits; otherwise use ``bloom_inner_join``."""
    if _is_broadcastable(lookup):
        return broadcast(lookup).join(documents, list(on))
    return bloom_inner_join(lookup, documents, *on)


def bloom_inner_join(lookup: DataFrame, documents: DataFrame, *on: str) -> DataFrame:
    """Inner-join a narrow table to ``documents``, Bloom-filtering them to reduce the shuffle."""
    return join_without_broadcast(lookup, bloom_prefilter(documents, on, lookup), on)


def bloom_left_join(documents: DataFrame, lookup: DataFrame, *on: str) -> DataFrame:
    """Left-join ``documents`` to a narrow table. Most unmatched rows skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(documents, on, lookup)
    return join_without_broadcast(lookup, candidates, on, "right").unionByName(
        unmatched, allowMissingColumns=True
    )


def join_registry(
    documents: DataFrame, id_column: str, registry: DataFrame, key: str, how: str
) -> DataFrame:
    """Left- or inner-join a document log to a registry on a potentially skewed key.

    A registry too large to broadcast is first joined to the document IDs only. The documents are
    then shuffled by ID, which distributes them evenly for downstream parsing.
    """
    if _is_broadcastable(registry):
        return documents.join(broadcast(registry), key, how)
    settings = documents.select(id_column, key).distinct().join(registry, key, how)
    return join_without_broadcast(settings, documents.drop(key), [id_column])


def filter_by_keys(
    table: DataFrame, column: str, key_values: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Return the rows of ``table`` whose ``column`` value is in ``key_values``.

    This avoids shuffling the full history for a small batch.

    Args:
        num_buckets: the table's bucket count, if it is bucketed by ``column``. The keys are then
            partitioned to match, so the table is not shuffled regardless of the number of keys.
    """
    keys_df = key_values.toDF(column)
    if num_buckets:
        lookup = (
            keys_df
            if _is_broadcastable(keys_df)
            else keys_df.distinct().repartition(num_buckets, column)
        )
        return table.join(lookup, column, "left_semi")
    if not _is_broadcastable(keys_df):
        # Materialize first, since Spark must know the key set is small before it starts a shuffle.
        keys_df = materialize(keys_df.distinct())
    return lookup_join(table, keys_df, [column], "left_semi")


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two DataFrames where a key may have many rows on both sides.

    Spark only detects skew in a join's input, but here it is the output that is large. ``right``,
    which must be materialized, is therefore broadcast if it is small, preserving the partitioning
    of ``left``. Otherwise, the keys with the most rows in ``right`` are salted.
    """
    if _is_broadcastable(right):
        return left.join(broadcast(right), key)

    salts_per_key = least(ceil(count("*") / MATCHES_PER_SALT), lit(MAX_SALTS))
    hot_keys = broadcast(
        right.groupBy(key)
        .agg(salts_per_key.alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), key)
        .limit(MAX_SALTED_KEYS)
    )
    salt_count = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*left.columns), salt_count)
    exploded_salts = explode(sequence(lit(0), salt_count - 1))
    salted_left = left.join(hot_keys, key, "left").withColumn("_salt", row_salt)
    replicated_right = right.join(hot_keys, key, "left").withColumn(
        "_salt", exploded_salts
    )
    return salted_left.join(replicated_right.hint("merge"), [key, "_salt"]).drop(
        "_salt", "_salts"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Unlike a window, this pre-aggregates before the shuffle."""
    return _select_row_per_key(min_by, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Unlike a window, this pre-aggregates before the shuffle."""
    return _select_row_per_key(max_by, df, keys, order_by)


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table can be broadcast, measuring its rows if file size is inconclusive."""
    threshold = get_broadcast_threshold(table.sparkSession)
    file_bytes = estimate_scan_bytes(table)
    if file_bytes > threshold:
        return False
    return (
        file_bytes <= MAX_ESTIMATED_BROADCAST_BYTES
        or _measure_uncompressed_bytes(table) <= _MAX_COMPRESSION_RATIO * threshold
    )


def _measure_uncompressed_bytes(table: DataFrame) -> int:
    row_bytes = lit(_FIELD_BYTES * (1 + len(table.columns))).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
    with adaptive_broadcasts(table.sparkSession):
        return table.agg(F.sum(row_bytes)).first()[0] or 0


def _select_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    selected_row = agg_fn(value_struct, struct(*order_by)).alias("_picked")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")
