"""Ingest raw XML files of any size into the items and stories of changed feeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
    xxhash64,
)

from wiredesk.functions.columns import ColumnOrName
from wiredesk.operators import feeds
from wiredesk.operators.dumps import split_dumps
from wiredesk.operators.errors import build_error_rows
from wiredesk.operators.gates import passes_gate
from wiredesk.operators.joins import broadcast_or_bloom_join, join_without_broadcast
from wiredesk.operators.state import get_stored_records
from wiredesk.plans import tables
from wiredesk.plans.ingest import Ingest
from wiredesk.sources.scratch import materialize, scratch_scope
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables, create_empty_df

# One row per processed file. `status` is one of ERROR_STATUSES, `no_items` or a feed gate status.
DOWNLOADS = Table("downloads")
ERROR_STATUSES = ("empty", "no_publisher", "malformed")

_POLL_COLUMNS = ("poll_id", "pub_key", *feeds.ITEM_SETTINGS)
_REPORT_SCHEMA = (
    "poll_id bigint, pos int, pub_key string, status string, item_xml string"
)


@dataclass(frozen=True)
class DownloadIngest(Ingest):
    """An ``Ingest`` that produces the same stories from files that may be too large for one row.

    ``polls`` are rows from ``raw_files.read_all_downloads``. An oversized file (a dump) is split in
    parallel, and its items stay distributed across tasks. MD5 cannot be computed in parallel, so
    this class uses a different digest for all feeds. As a result, a feed previously ingested from
    a table is detected as changed one extra time.
    """

    @cached_property
    def poll_index(self) -> DataFrame:
        if self._dumps is None:
            return self._opened
        dump_index, _ = self._dumps
        inline_index = self._opened.where(~_is_dump())
        return materialize(
            inline_index.unionByName(dump_index, allowMissingColumns=True)
        )

    @cached_property
    def gated_polls(self) -> DataFrame:
        stored = get_stored_records(
            self.state, self.poll_index, "feed_key", digest="md5"
        )
        return materialize(feeds.detect_poll_changes(self.poll_index, stored))

    @cached_property
    def changed_polls(self) -> DataFrame:
        return self.gated_polls.where(passes_gate())

    @cached_property
    def changed_items(self) -> DataFrame:
        changed = self.changed_polls
        is_inline = isnotnull("spans")
        items = feeds.extract_items(
            self.polls, changed.where(is_inline).select(*_POLL_COLUMNS, "spans")
        )
        if self._dumps is None:
            return items
        _, dump_items = self._dumps
        changed_dumps = changed.where(~is_inline).select(*_POLL_COLUMNS)
        return items.unionByName(
            broadcast_or_bloom_join(changed_dumps, dump_items, "poll_id")
        )

    @cached_property
    def _opened(self) -> DataFrame:
        how = "left" if self.only is None else "inner"
        return materialize(
            feeds.index_polls(self.polls, self.publishers, how, _aggregate_item_digest)
        )

    @cached_property
    def _dumps(self) -> tuple[DataFrame, DataFrame] | None:
        dump_polls = self._opened.where(_is_dump())
        return (
            None
            if dump_polls.isEmpty()
            else _read_dumps(dump_polls, self.polls, self.publishers)
        )


def ingest_downloads(inputs: InputTables, store: TableStore, files: DataFrame) -> None:
    """Ingest unprocessed files and append the items of changed feeds to the item table.

    Invalid files go to the error table, with their text unless they are too large for a row.

    Args:
        files: rows from ``raw_files.read_nonempty_downloads`` and ``raw_files.list_empty_files``.
    """
    with scratch_scope(inputs.spark):
        new_files = tables.DOWNLOADED_POLLS.untaken(store, materialize(files))
        if new_files is not None:
            store.commit(
                _batch(DownloadIngest(inputs, new_files, tables.load_state(store)))
            )


def build_download_report(store: TableStore) -> DataFrame:
    """Return one row per processed file and emitted item; ``pos`` is -1 if a file emitted none."""
    if not store.has(DOWNLOADS):
        return create_empty_df(store.spark, _REPORT_SCHEMA)
    items = store.read(tables.ITEMS).select("poll_id", "pos", "item_xml")
    report = join_without_broadcast(
        store.read(DOWNLOADS), items, ["poll_id"], "left"
    ).fillna(-1, ["pos"])
    return report.select("poll_id", "pos", "pub_key", "status", "item_xml")


def _batch(ingest: DownloadIngest) -> dict[Table, DataFrame]:
    index = ingest.poll_index
    gated = ingest.gated_polls
    load_status = col("load_status")
    status = when(col("rejected_text") == "", "empty").when(
        load_status == "empty", "no_items"
    )
    skipped = index.where(load_status != "ok").withColumn(
        "status", status.otherwise(load_status)
    )
    invalid = skipped.where(col("status").isin(*ERROR_STATUSES))
    id_columns = ["poll_id", "pub_key"]
    report_columns = [*id_columns, "status", "item_count"]
    return {
        DOWNLOADS: gated.where(load_status == "ok")
        .select(*report_columns)
        .union(skipped.select(*report_columns)),
        tables.ITEMS: feeds.with_item_guid(ingest.changed_items),
        tables.ERRORS: build_error_rows(
            invalid, "feed_load", "status", id_columns, "rejected_text"
        ),
        tables.STATE: ingest.feed_writes(),
        **tables.DOWNLOADED_POLLS.entry(index),
    }


def _is_dump() -> Column:
    return col("load_status") == "missing"


def _read_dumps(
    dump_polls: DataFrame, files: DataFrame, publishers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the poll index rows and the items of files too large to load into a single row."""
    file_metadata = files.groupBy("poll_id").agg(
        F.min("path").alias("path"), F.min("size").alias("size")
    )
    dumps = materialize(
        dump_polls.select(*_POLL_COLUMNS, "fetched_at")
        .join(file_metadata, "poll_id")
        .join(publishers.select("pub_key", "item_namespace", "is_reversed"), "pub_key")
    )
    parse_results, items = split_dumps(dumps)
    items = materialize(items)
    summaries = items.groupBy("poll_id").agg(
        count("*").cast("int").alias("item_count"),
        F.hex(bit_xor(_item_hash("item_xml", "pos"))).alias("digest"),
    )
    load_status = when(~col("is_well_formed"), "malformed").when(
        isnull("digest"), "empty"
    )
    index = (
        dumps.join(parse_results, "poll_id")
        .join(summaries, "poll_id", "left")
        .withColumn("load_status", load_status.otherwise("ok"))
        .select(*_POLL_COLUMNS, "fetched_at", "digest", "item_count", "load_status")
    )
    return index.fillna(0, ["item_count"]), items


def _aggregate_item_digest(items: Column) -> Column:
    """Return an order-sensitive digest of the items that, unlike MD5, can be computed in parallel."""
    hashes = transform(items, _item_hash)
    return F.hex(
        aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))
    )


def _item_hash(item_xml: ColumnOrName, pos: ColumnOrName) -> Column:
    return xxhash64(pos, item_xml)
