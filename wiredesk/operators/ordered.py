"""Running aggregates per key that stay parallel under heavy data skew.

Every gate depends on the preceding rows with the same key. A plain window handles that, but sorts
the whole key in one task. This module samples the data to detect hot keys and range-partitions
them into slices. The window runs per slice, and the aggregates of earlier slices are joined in from
a carry table with one row per slice. The result matches a plain window for any slice boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from wiredesk.functions.columns import ColumnOrName, as_column
from wiredesk.operators.joins import lookup_join

# Minimum number of rows per slice when splitting a hot key.
SLICE_ROWS_SETTING = "spark.wiredesk.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Caps the number of collected boundaries and the size of the broadcast carry table.
MAX_SLICES = 20_000

# Slicing costs a second scan, so a key is split only if it exceeds this many average partitions.
_HOT_KEY_FACTOR = 1.5
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged in order.

    Attributes:
        running: the aggregate as a window function.
        whole: the aggregate over an unsorted slice, given the value and the row's sort key.
        combine: merges the result of all earlier slices with that of the current slice.
        counts_copies: whether duplicate rows affect the result.
    """

    value: Column
    running: Callable[[Column], Column]
    whole: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    counts_copies: bool = False


def latest(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        as_column(value),
        running=lambda value: last(value, ignorenulls=True),
        whole=lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        combine=lambda previous, current: coalesce(current, previous),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that returns the maximum value."""
    return RunningAggregate(
        as_column(value), F.max, lambda value, _: F.max(value), greatest
    )


def running_count_if(condition: Column) -> RunningAggregate:
    """Build a running count of the rows that match ``condition``; 0 if there are none."""
    return RunningAggregate(
        condition.cast("long"),
        running=F.sum,
        whole=lambda value, _: F.sum(value),
        combine=lambda previous, current: coalesce(previous, lit(0))
        + coalesce(current, lit(0)),
        counts_copies=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summaries: Mapping[str, RunningAggregate],
    *,
    start: DataFrame | None = None,
    distinct: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the aggregates in ``summaries``, computed over the preceding rows with the same key.

    This eagerly counts ``rows``, and samples it if it is large, so it should be cheap to scan:
    a table, or the result of ``materialize``.

    Args:
        order: ascending, non-null sort columns that, with ``keys``, uniquely identify a row.
        start: at most one seed row per key, without the ``order`` columns. It sorts before the
            key's other rows and is not returned. Gates use it to resume from stored state.
        distinct: deduplicate the output without an extra shuffle. The aggregates still see the
            duplicates, so this works with ``latest`` and ``running_max`` but is rejected for
            ``running_count_if``.
        sample_from: a cheaper DataFrame with the same keys and order, to count and sample instead.
    """
    if distinct and any(agg.counts_copies for agg in summaries.values()):
        raise ValueError("remove repeated rows before counting them")
    boundaries = _SliceBoundaries.find(
        rows if sample_from is None else sample_from, keys, order
    )
    columns = [name for name in rows.columns if name not in summaries]
    if start is not None:
        rows = rows.unionByName(start, allowMissingColumns=True)

    partition_keys = list(keys)
    if boundaries:
        # Duplicates share a sort key and cannot be split; if numerous, drop them before shuffling.
        rows = rows.distinct() if distinct and boundaries.has_repeats else rows
        carry_table = _carried(
            boundaries.number_slices(rows, cut_keys_only=True), keys, order, summaries
        )
        rows = boundaries.number_slices(rows)
        partition_keys.append(_SLICE_COLUMN)

    window = _preceding_rows_window(partition_keys, order)
    window_columns = {
        f"_own_{name}": agg.running(agg.value).over(window)
        for name, agg in summaries.items()
    }
    if distinct:
        sort_key = struct(*order)
        window_columns["_is_copy"] = last(sort_key).over(window).eqNullSafe(sort_key)
    rows = rows.withColumns(window_columns)
    if distinct:
        rows = rows.where(~col("_is_copy"))
    if start is not None:
        rows = rows.where(isnotnull(order[0]))
    if boundaries:
        rows = lookup_join(rows, broadcast(carry_table), partition_keys)

    def merge_partials(name: str) -> Column:
        previous = col(f"_earlier_{name}") if boundaries else lit(None)
        return summaries[name].combine(previous, col(f"_own_{name}")).alias(name)

    return rows.select(*columns, *map(merge_partials, summaries))


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key as column ``name``."""
    counted = with_running_aggregates(
        rows, keys, order, {name: running_count_if(lit(True))}
    )
    return counted.withColumn(name, col(name) + 1)


def _preceding_rows_window(
    partition_keys: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _carried(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summaries: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Build the carry table: for each slice of a hot key, the aggregates of its earlier slices."""
    sort_key = struct(*order)
    per_slice = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *(agg.whole(agg.value, sort_key).alias(name) for name, agg in summaries.items())
    )
    window = _preceding_rows_window(keys, [_SLICE_COLUMN])
    return per_slice.select(
        *keys,
        _SLICE_COLUMN,
        *(
            agg.running(col(name)).over(window).alias(f"_earlier_{name}")
            for name, agg in summaries.items()
        ),
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """The split points at which new slices begin, each made of a key hash and a sort key."""

    point: Column
    point_type: DataType
    points_as_json: Sequence[str]
    key_hashes: Collection[int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> _SliceBoundaries | None:
        """Estimate boundaries for roughly equal slices, or return None if there are no hot keys."""
        conf = rows.sparkSession.conf
        min_rows = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        row_count = rows.count()
        if row_count <= min_rows:
            return None
        rows_per_partition = row_count / int(conf.get("spark.sql.shuffle.partitions"))
        rows_per_slice = max(
            min_rows, rows_per_partition / _SLICES_PER_PARTITION, row_count / MAX_SLICES
        )

        point = struct(xxhash64(*keys).alias("key_hash"), *order)
        step = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
        sample = rows.select(point.alias("point")).sample(step / rows_per_slice, seed=0)
        rank = row_number().over(Window.partitionBy("point.key_hash").orderBy("point"))
        candidates = (
            sample.withColumn("rank", rank)
            .where(col("rank") % step == 0)
            .select("point.key_hash", to_json("point"))
            .collect()
        )
        slice_counts = Counter(key_hash for key_hash, _ in candidates)
        hot_keys = {
            key
            for key, count in slice_counts.items()
            if count * rows_per_slice > _HOT_KEY_FACTOR * rows_per_partition
        }
        points = [
            point_json for key_hash, point_json in candidates if key_hash in hot_keys
        ]
        return (
            cls(point, sample.schema["point"].dataType, points, hot_keys)
            if hot_keys
            else None
        )

    @property
    def has_repeats(self) -> bool:
        """Whether the duplicates of a single sort key fill more than one slice."""
        return len(set(self.points_as_json)) < len(self.points_as_json)

    def number_slices(
        self, rows: DataFrame, *, cut_keys_only: bool = False
    ) -> DataFrame:
        """Add each row's slice index using binary search; null for keys that are not split.

        The index is the number of boundaries at or before the row.
        """
        points_json = lit(f"[{','.join(self.points_as_json)}]")
        points = sort_array(from_json(points_json, ArrayType(self.point_type)))

        def advance(offset: Column, stride: Column) -> Column:
            can_advance = get(points, offset + stride - 1) <= col("_point")
            return when(can_advance, offset + stride).otherwise(offset)

        strides = [
            2**power for power in reversed(range(len(self.points_as_json).bit_length()))
        ]
        is_hot_key = expr(
            f"_point.key_hash IN ({', '.join(f'{h}L' for h in self.key_hashes)})"
        )
        with_point = rows.withColumn("_point", self.point)
        if cut_keys_only:
            with_point = with_point.where(is_hot_key)
        slice_index = when(is_hot_key, aggregate(lit(strides), lit(0), advance))
        return with_point.withColumn(_SLICE_COLUMN, slice_index).drop("_point")
