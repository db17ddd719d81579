"""Job output and state tables, committed together in numbered batches.

Every table is plain Parquet under ``<table>/batch=<n>/``, or for a daily log under
``<table>/log_date=<day>/batch=<n>/``. A batch is fully staged under ``_pending``, committed with a
marker in ``_commits``, then renamed into place, output before state. A run that fails before the
marker is written changes nothing; one that fails after it is rolled forward when the store is next
opened. Rows are therefore never lost or duplicated, and nothing is overwritten or deleted. The file
system must support atomic directory renames, and a store allows only one writer at a time.

Batches of a keyed table are compacted into snapshots, and those into snapshots of the next tier.
Each snapshot covers only the data added since the previous one, so compaction cost scales with the
new rows, and a row is rewritten once per tier regardless of the history's length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from wiredesk.sources import buckets
from wiredesk.sources.broadcasts import adaptive_broadcasts
from wiredesk.sources.folders import Folder
from wiredesk.sources.scratch import run_concurrently, make_scratch_path

BATCH_COLUMN = "batch"
DATE_COLUMN = "log_date"
KEY_SPACE_COLUMN = "key_space"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a ``TableStore``.

    Without ``keys``, the table is append-only and stored in the output directory. With ``keys``,
    it is stored in the state directory and each batch is upserted by key, unless a ``merge``
    aggregate is given to combine the values of all batches.

    Attributes:
        columns: DDL schema of a daily or bucketed table; empty batches have no file to infer it from.
        daily: partition by ``log_date``, with each day's batches under that partition.
        bucketed: bucket by the first key, so that key lookups never shuffle the table.
        space: returns the ``key_space`` expression used to partition a bucketed table.
        clustered: write one file per task, ignoring the session's ``maxRecordsPerFile``.
    """

    name: str
    keys: tuple[str, ...] = ()
    merge: Callable[[str], Column] | None = None
    columns: str | None = None
    daily: bool = False
    bucketed: bool = False
    space: Callable[[], Column] | None = None
    clustered: bool = False


@dataclass(frozen=True)
class DerivedRows:
    """Rows computed by applying ``build`` to the rows the same batch wrote to ``source``."""

    source: Table
    build: Callable[[DataFrame], DataFrame]


class ConcurrentRunError(RuntimeError):
    """Another run committed to the store after this one had read it."""


class TableStore:
    """Reads and commits the tables in a job's output and state directories.

    Args:
        state_dir: directory for keyed tables and commit markers; defaults to ``output_dir``.
        compact_after: number of batches, or snapshots in one tier, that triggers compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        state_dir: str | None = None,
        *,
        compact_after: int = 24,
    ) -> None:
        self.spark = spark
        self.output = Folder(spark, output_dir)
        self.state = Folder(spark, state_dir or output_dir)
        self._compact_after = max(compact_after, 2)
        self._schemas: dict[Table, StructType] = {}
        self._catalog_names: dict[Table, str] = {}
        self._in_catalog: set[tuple[Table, int, int]] = set()
        self._last_commit = self._newest_mark()
        if self._last_commit:
            self._publish(self._last_commit)

    @classmethod
    def at(
        cls, spark: SparkSession, output_dir: str | None, state_dir: str | None = None
    ) -> TableStore:
        """Open the store in the given directories, or in a new scratch directory if none is given."""
        return cls(
            spark,
            output_dir or state_dir or make_scratch_path(spark, "output"),
            state_dir,
        )

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or 0 before the first commit."""
        return _parse_batch_id(self._last_commit) if self._last_commit else 0

    @cached_property
    def buckets(self) -> int:
        """The bucket count for bucketed tables, fixed permanently by the first commit."""
        markers = (self.state / "_buckets").names()
        if not markers:
            raise ValueError(
                f"{self.state.path} holds no state of this version of wiredesk"
            )
        return int(markers[0])

    def folder(self, table: Table) -> Folder:
        """Return the table's directory."""
        return self._root(table) / table.name

    def has(self, table: Table) -> bool:
        """Return whether any batch has written to the table."""
        return self.last_batch_of(table) > 0

    def last_batch_of(self, table: Table) -> int:
        """Return the ID of the latest batch that wrote to the table, or 0 if none has."""
        return max(
            (
                batch_id
                for batch_ids in self._live(table).values()
                for batch_id in batch_ids
            ),
            default=0,
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, each with the ``batch`` that wrote it."""
        if not table.keys:
            return self._reader(table).parquet(self.folder(table).path)
        return _resolve(table, self.versions(table))

    def read_last(self, table: Table) -> DataFrame:
        """Read only the rows written by the table's latest batch."""
        latest_batch_id = self.last_batch_of(table)
        if table.daily:
            return (
                self.read(table)
                .where(col(BATCH_COLUMN) == latest_batch_id)
                .drop(BATCH_COLUMN)
            )
        return self._read_tiers(table, {0: [latest_batch_id]}).drop(BATCH_COLUMN)

    def read_day(self, table: Table, day: date) -> DataFrame:
        """Read one date partition of a daily table without listing files in other partitions."""
        folder = self.folder(table)
        paths = [
            part.path
            for name, part in folder.partitions(DATE_COLUMN).items()
            if name == str(day)
        ]
        return self._reader(table).option("basePath", folder.path).parquet(*paths)

    def versions(self, table: Table) -> DataFrame:
        """Read a keyed table's unresolved row versions, so callers can filter by key first."""
        return self._read_tiers(table, self._live(table))

    def commit(self, outputs: Mapping[Table, DataFrame | DerivedRows]) -> None:
        """Commit one batch to multiple tables atomically."""
        commit_id = f"{self.last_batch + 1:010d}-{uuid4().hex}"
        if not self._last_commit and not (self.state / "_buckets").names():
            (
                self.state / "_buckets" / str(buckets.default_bucket_count(self.spark))
            ).create()

        def get_staging_dir(table: Table) -> Folder:
            return self._root(table) / "_pending" / commit_id / table.name

        def stage_table(table: Table) -> None:
            self._write(table, outputs[table], get_staging_dir(table))

        derived = {
            table: output
            for table, output in outputs.items()
            if isinstance(output, DerivedRows)
        }
        outputs = {
            table: output for table, output in outputs.items() if table not in derived
        }
        with adaptive_broadcasts(self.spark):
            run_concurrently(
                self.spark, *(partial(stage_table, table) for table in outputs)
            )
            for table, output in derived.items():
                reader = self.spark.read.schema(outputs[output.source].schema)
                outputs[table] = output.build(
                    reader.parquet(get_staging_dir(output.source).path)
                )
                stage_table(table)
        if self._newest_mark() != self._last_commit:
            raise ConcurrentRunError(f"{self.state.path} was changed by another run")
        (self.state / "_commits" / commit_id).create()
        self._last_commit = commit_id
        self._publish(commit_id)
        for table, df in outputs.items():
            self._schemas[table] = df.schema
            if table.keys:
                self._compact(table)

    def _write(self, table: Table, df: DataFrame, folder: Folder) -> None:
        if table.columns:
            df = df.to(StructType.fromDDL(table.columns))
        if table.bucketed:
            partition_columns = {KEY_SPACE_COLUMN: table.space()} if table.space else {}
            output_df = df.withColumns(partition_columns)
            buckets.write_bucketed(
                output_df, folder, table.keys[0], self.buckets, list(partition_columns)
            )
        elif table.daily:
            df.hint("rebalance", DATE_COLUMN).write.partitionBy(DATE_COLUMN).parquet(
                folder.path
            )
        else:
            options = {"maxRecordsPerFile": 0} if table.clustered else {}
            df.write.options(**options).parquet(folder.path)

    def _publish(self, commit_id: str) -> None:
        batch_partition = f"{BATCH_COLUMN}={_parse_batch_id(commit_id)}"
        for root in (self.output, self.state):
            staging_dir = root / "_pending" / commit_id
            for name in staging_dir.names():
                for day, part in (staging_dir / name).partitions(DATE_COLUMN).items():
                    part.rename_to(
                        root / name / f"{DATE_COLUMN}={day}" / batch_partition
                    )
                (staging_dir / name).rename_to(root / name / batch_partition)

    def _compact(self, table: Table) -> None:
        tier = 0
        while len(batch_ids := self._live(table).get(tier, ())) >= self._compact_after:
            staging_dir = self.state / "_pending" / uuid4().hex
            df = _resolve(table, self._read_tiers(table, {tier: batch_ids})).drop(
                BATCH_COLUMN
            )
            # Sort by key so that ID range scans can skip most files.
            self._write(
                table, df if table.bucketed else df.orderBy(*table.keys), staging_dir
            )
            tier += 1
            staging_dir.rename_to(
                self._tier(table, tier) / f"{BATCH_COLUMN}={self.last_batch}"
            )

    def _live(self, table: Table) -> dict[int, list[int]]:
        """Return the uncompacted batch or snapshot IDs per tier, omitting tiers that have none."""
        names = self.state.names() if table.keys else []
        matches = (
            re.fullmatch(rf"{re.escape(table.name)}_snapshots(\d*)", name)
            for name in names
        )
        live_batches, compacted_through = {}, 0
        for tier in sorted(
            {0, *(int(match[1] or 1) for match in matches if match)}, reverse=True
        ):
            batch_ids = map(int, self._tier(table, tier).partitions(BATCH_COLUMN))
            if live_ids := [
                batch_id for batch_id in batch_ids if batch_id > compacted_through
            ]:
                live_batches[tier], compacted_through = live_ids, max(live_ids)
        return live_batches

    def _read_tiers(
        self, table: Table, tiers: Mapping[int, Sequence[int]]
    ) -> DataFrame:
        if table.bucketed:
            return self._read_bucketed(table, tiers)
        tier_dfs = [self._read_batches(table, *tier) for tier in tiers.items()]
        return reduce(lambda acc, df: acc.unionByName(df), tier_dfs)

    def _read_bucketed(
        self, table: Table, tiers: Mapping[int, Sequence[int]]
    ) -> DataFrame:
        """Read the tiers as partitions of one catalog table, since a union would lose bucketing."""
        if table not in self._catalog_names:
            partition_types = {
                "tier": "int",
                BATCH_COLUMN: "int",
                **({KEY_SPACE_COLUMN: "string"} if table.space else {}),
            }
            schema_ddl = ", ".join(
                [table.columns, *map(" ".join, partition_types.items())]
            )
            layout = schema_ddl, table.keys[0], self.buckets, list(partition_types)
            name = buckets.register_bucketed_table(
                self.spark, self.folder(table), *layout
            )
            self._catalog_names[table] = name
        requested_batches = {
            (table, tier, batch_id)
            for tier, batch_ids in tiers.items()
            for batch_id in batch_ids
        }
        new_partitions = []
        for _, tier, batch_id in requested_batches - self._in_catalog:
            partition_spec = {"tier": tier, BATCH_COLUMN: batch_id}
            folder = self._tier(table, tier) / f"{BATCH_COLUMN}={batch_id}"
            subpartitions = [
                (partition_spec | {KEY_SPACE_COLUMN: s}, part)
                for s, part in folder.partitions(KEY_SPACE_COLUMN).items()
            ]
            new_partitions += (
                subpartitions if table.space else [(partition_spec, folder)]
            )
        buckets.add_partitions(self.spark, self._catalog_names[table], new_partitions)
        self._in_catalog |= requested_batches
        tier_filters = (
            (col("tier") == tier) & col(BATCH_COLUMN).isin(batch_ids)
            for tier, batch_ids in tiers.items()
        )
        partition_filter = reduce(or_, tier_filters, lit(False))
        return (
            self.spark.table(self._catalog_names[table])
            .where(partition_filter)
            .drop("tier")
        )

    def _read_batches(
        self, table: Table, tier: int, batch_ids: Sequence[int]
    ) -> DataFrame:
        folder = self._tier(table, tier)
        paths = [(folder / f"{BATCH_COLUMN}={batch_id}").path for batch_id in batch_ids]
        return self._reader(table).option("basePath", folder.path).parquet(*paths)

    def _reader(self, table: Table) -> DataFrameReader:
        schema = (
            f"{table.columns}, {BATCH_COLUMN} int"
            if table.columns
            else self._schemas.get(table)
        )
        return self.spark.read.schema(schema) if schema else self.spark.read

    def _root(self, table: Table) -> Folder:
        return self.state if table.keys else self.output

    def _tier(self, table: Table, tier: int) -> Folder:
        snapshot_dir = self.state / f"{table.name}_snapshots{tier if tier > 1 else ''}"
        return snapshot_dir if tier else self.folder(table)

    def _newest_mark(self) -> str | None:
        return max((self.state / "_commits").names(), default=None)


def _resolve(table: Table, versions_df: DataFrame) -> DataFrame:
    value_columns = [
        name for name in versions_df.columns if name not in (*table.keys, BATCH_COLUMN)
    ]
    grouped = versions_df.groupBy(*table.keys)
    if table.merge:
        merge_exprs = (table.merge(name).alias(name) for name in value_columns)
        return grouped.agg(*merge_exprs, F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    latest_df = grouped.agg(
        max_by(struct(*value_columns, BATCH_COLUMN), BATCH_COLUMN).alias("newest")
    )
    return latest_df.select(*table.keys, "newest.*")


def _parse_batch_id(commit_id: str) -> int:
    return int(commit_id.partition("-")[0])
