"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key sets one bit in each word of a single block (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building is an aggregation, and probing is one equi-join.
The filter takes under 3 bytes per key and has a false positive rate below 0.1%.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    floor,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from wiredesk.sources.broadcasts import adaptive_broadcasts
from wiredesk.sources.scratch import materialize

_WORD_COLUMNS = [f"word_{number}" for number in range(8)]
_KEYS_PER_BLOCK = 26
_MIN_BLOCKS = 64
# Above this fraction of the limit, sizing the filter by distinct keys is worth the shuffle.
_LARGE_SHARE_THRESHOLD = 0.05
_FILE_SLICE_COLUMNS = ("_file", "_file_slice")

# Maximum number of keys per broadcast filter. The default gives a table of about 70 MB.
FILTER_KEYS_SETTING = "spark.wiredesk.maxFilterKeys"
DEFAULT_FILTER_KEYS = 20_000_000


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on column ``key``. Triggers a count of ``rows`` to size the filter."""
    block_count = _compute_block_count(rows.count())
    blocks = _build_blocks(rows, col(key), block_count)
    return blocks.withColumn("block_count", lit(block_count).cast("long"))


def probe_bloom_filter(rows: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is false only for keys that are definitely not in the filter."""
    first_block = bloom_filter.select("block_count").first()
    block_count = first_block["block_count"] if first_block else _MIN_BLOCKS
    return _probe_blocks(rows, col(key), bloom_filter, block_count)


def bloom_prefilter(
    rows: DataFrame, join_keys: Sequence[str], build_side: DataFrame
) -> DataFrame:
    """Return the ``rows`` that may match the table ``build_side``, without shuffling them."""
    return _probe_broadcast_filters(
        rows, join_keys, build_side, col("maybe_known")
    ).drop("maybe_known")


def split_by_bloom_filter(
    rows: DataFrame, join_keys: Sequence[str], build_side: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into the candidates that ``bloom_prefilter`` keeps and the unmatched rows."""
    probed = _probe_broadcast_filters(rows, join_keys, build_side, lit(True))
    candidates = probed.where("maybe_known")
    unmatched = probed.where("NOT maybe_known")
    return candidates.drop("maybe_known"), unmatched.drop("maybe_known")


def _probe_broadcast_filters(
    rows: DataFrame, join_keys: Sequence[str], build_side: DataFrame, predicate: Column
) -> DataFrame:
    """Add ``maybe_known`` using broadcast Bloom filters, each within the configured key limit.

    Above the limit, keys are first mapped to the files that contain them. Each file group is then
    scanned separately with a filter of only its keys, and rows that satisfy ``predicate`` are
    materialized. This way one filter is in use at a time, and only keys are shuffled.
    """
    max_keys = int(
        rows.sparkSession.conf.get(FILTER_KEYS_SETTING, str(DEFAULT_FILTER_KEYS))
    )
    key = xxhash64(
        *(
            col(name).cast(rows.schema[name].dataType.simpleString())
            for name in join_keys
        )
    )
    hashes = build_side.select(key.alias("_key"))
    with adaptive_broadcasts(build_side.sparkSession):
        key_count = build_side.count()
        if key_count > _LARGE_SHARE_THRESHOLD * max_keys:
            key_count = hashes.distinct().count()
    block_count = _compute_block_count(min(key_count, max_keys))

    def probe(probe_rows: DataFrame, build_hashes: DataFrame) -> DataFrame:
        blocks = broadcast(_build_blocks(build_hashes, col("_key"), block_count))
        return _probe_blocks(probe_rows, key, blocks, block_count).where(predicate)

    if key_count <= max_keys:
        return probe(rows, hashes)
    sliced = _with_file_slices(rows, max_keys)
    key_locations = sliced.select(*_FILE_SLICE_COLUMNS, key.alias("_key")).distinct()
    matched_keys = materialize(
        key_locations.join(hashes.distinct(), "_key", "left_semi").orderBy(
            *_FILE_SLICE_COLUMNS
        )
    )
    group_results = (
        materialize(
            probe(
                sliced.where(in_group).drop(*_FILE_SLICE_COLUMNS),
                matched_keys.where(in_group),
            )
        )
        for in_group in _build_file_group_predicates(matched_keys, max_keys)
    )
    return reduce(lambda acc, df: acc.unionByName(df), group_results)


def _with_file_slices(rows: DataFrame, rows_per_slice: int) -> DataFrame:
    """Add each row's Parquet file path and slice index, materializing ``rows`` if necessary."""
    try:
        rows.select(rows.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        rows = materialize(rows)
    # An outer join may have added rows that have no source file.
    file_path = coalesce("_metadata.file_path", lit(""))
    location = file_path, floor(zeroifnull("_metadata.row_index") / rows_per_slice)
    return rows.withColumns(dict(zip(_FILE_SLICE_COLUMNS, location)))


def _build_file_group_predicates(
    key_locations: DataFrame, max_keys: int
) -> list[Column]:
    """Build predicates that range-partition all file slices, at most ``max_keys`` keys per group.

    Collects one count per slice to the driver, which is about the size of Spark's own file listing.
    """
    file_col, slice_col = map(col, _FILE_SLICE_COLUMNS)
    lower_bounds = [lit(True)]
    upper_bounds = []
    capacity = max_keys
    for path, slice_index, key_count in sorted(
        key_locations.groupBy(*_FILE_SLICE_COLUMNS).count().collect()
    ):
        if key_count > capacity:
            # The standalone comparison on the file path lets Spark prune other files.
            lower_bounds.append(
                (file_col >= path) & ((file_col > path) | (slice_col >= slice_index))
            )
            before_slice = (file_col <= path) & (
                (file_col < path) | (slice_col < slice_index)
            )
            upper_bounds.append(before_slice if slice_index else file_col < path)
            capacity = max_keys
        capacity -= key_count
    return [
        lower & upper for lower, upper in zip(lower_bounds, [*upper_bounds, lit(True)])
    ]


def _compute_block_count(key_count: int) -> int:
    return max(_MIN_BLOCKS, math.ceil(key_count / _KEYS_PER_BLOCK))


def _build_blocks(rows: DataFrame, key: Column, block_count: int) -> DataFrame:
    words = [bit_or(_bit(key, word)).alias(word) for word in _WORD_COLUMNS]
    return rows.groupBy(_block_index(key, block_count).alias("block")).agg(*words)


def _probe_blocks(
    rows: DataFrame, key: Column, blocks: DataFrame, block_count: int
) -> DataFrame:
    all_bits_set = least(
        *(col(word).bitwiseAND(_bit(key, word)) != 0 for word in _WORD_COLUMNS)
    )
    return (
        rows.withColumn("block", _block_index(key, block_count))
        .join(blocks, "block", "left")
        .select(*rows.columns, all_bits_set.eqNullSafe(True).alias("maybe_known"))
    )


def _block_index(key: Column, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit(key: Column, word: str) -> Column:
    position = pmod(xxhash64(key, lit(word)), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
