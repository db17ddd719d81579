"""Tests for batch commits, crash recovery and exactly-once processing."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, pmod, raise_error

from wiredesk.sources.folders import Folder
from wiredesk.sources.ledger import ProcessedIdTracker
from wiredesk.sources.scratch import materialize, scratch_scope, get_scratch_root
from wiredesk.sources.store import ConcurrentRunError, TableStore, Table

LOG_TABLE = Table("log")
LATEST_TABLE = Table("latest", keys=("id",))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda **options: TableStore(
        spark, f"{tmp_path}/output", f"{tmp_path}/state", **options
    )


def rows(spark, *ids, note=""):
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(ids))).alias("id"), lit(note).alias("note")
    )


def content(df):
    return sorted((row.id, row.note) for row in df.collect())


def test_batches_append_or_upsert_by_key(spark, reopen):
    for batch_df in (rows(spark, 1, 2, note="a"), rows(spark, 2, note="b")):
        reopen().commit({LOG_TABLE: batch_df, LATEST_TABLE: batch_df})
    assert content(reopen().read(LOG_TABLE)) == [(1, "a"), (2, "a"), (2, "b")]
    assert content(reopen().read_last(LOG_TABLE)) == [(2, "b")]
    assert content(reopen().read(LATEST_TABLE)) == [(1, "a"), (2, "b")]


def test_failed_write_commits_nothing(spark, reopen):
    failing_df = rows(spark, 1).withColumn(
        "note", raise_error("made-up fault").cast("string")
    )
    with pytest.raises(PySparkException):
        reopen().commit({LOG_TABLE: rows(spark, 1), LATEST_TABLE: failing_df})
    assert not reopen().has(LOG_TABLE)
    assert reopen().last_batch == 0


def test_commit_interrupted_between_tables_is_recovered(spark, reopen, monkeypatch):
    original_rename = Folder.rename_to

    def interrupt_state_rename(source, target):
        if "/state/" in target.path:
            raise KeyboardInterrupt
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename_to", interrupt_state_rename)
        reopen().commit({LATEST_TABLE: rows(spark, 1), LOG_TABLE: rows(spark, 1)})
    assert (
        content(reopen().read(LATEST_TABLE))
        == content(reopen().read(LOG_TABLE))
        == [(1, "")]
    )


def test_concurrent_commit_is_rejected(spark, reopen):
    first_store, second_store = reopen(), reopen()
    first_store.commit({LOG_TABLE: rows(spark, 1)})
    with pytest.raises(ConcurrentRunError):
        second_store.commit({LOG_TABLE: rows(spark, 1)})
    assert content(reopen().read(LOG_TABLE)) == [(1, "")]


def test_snapshot_supersedes_earlier_batches(spark, reopen):
    store = reopen(compact_after=2)
    for i in range(3):
        store.commit({LATEST_TABLE: rows(spark, i, 9, note=str(i))})
    assert content(store.read(LATEST_TABLE)) == [(0, "0"), (1, "1"), (2, "2"), (9, "2")]
    folders = {
        "/".join(path.split("/")[-3:-1])
        for path in store.read(LATEST_TABLE).inputFiles()
    }
    assert folders == {"latest_snapshots/batch=2", "latest/batch=3"}


def test_tracker_drops_processed_ids_and_keeps_late_arrivals(spark, reopen):
    tracker = ProcessedIdTracker("taken", "id")
    store = reopen()
    store.commit(tracker.entry(tracker.untaken(store, rows(spark, 1, 3, 3))))
    assert tracker.untaken(store, rows(spark, 3, 1)) is None
    assert content(tracker.untaken(store, rows(spark, 3, 4))) == [(4, "")]
    assert content(tracker.untaken(store, rows(spark, 1, 2, 4))) == [(2, ""), (4, "")]


def test_compaction_rewrites_only_batches_since_last_snapshot(spark, reopen):
    store = reopen(compact_after=2)
    for i in range(7):
        store.commit({LATEST_TABLE: rows(spark, i, 9, note=str(i))})
    latest_df = reopen().read(LATEST_TABLE)
    assert content(latest_df) == [*((i, str(i)) for i in range(7)), (9, "6")]
    folders = {"/".join(path.split("/")[-3:-1]) for path in latest_df.inputFiles()}
    assert folders == {
        "latest_snapshots2/batch=4",
        "latest_snapshots/batch=6",
        "latest/batch=7",
    }
    last_snapshot_df = spark.read.parquet(
        (store.state / "latest_snapshots/batch=6").path
    )
    assert content(last_snapshot_df) == [(4, "4"), (5, "5"), (9, "5")]


def test_tracker_stays_compact_and_exact_across_snapshots(spark, reopen):
    tracker = ProcessedIdTracker("taken", "id")
    store = reopen(compact_after=2)
    late_ids = [-640, -1, 0, 63, 64, 4095]
    boundary_ids = [-(2**63), 2**63 - 1]
    all_ids_df = spark.range(-640, 6400).union(rows(spark, *boundary_ids).select("id"))
    for remainder in range(3):
        batch_df = all_ids_df.where(
            ~col("id").isin(late_ids) & (pmod("id", lit(3)) == remainder)
        )
        store.commit(tracker.entry(batch_df))
    assert (
        sorted(row.id for row in tracker.untaken(store, all_ids_df).collect())
        == late_ids
    )
    assert store.read(tracker.table).count() == 7040 / 64 + len(boundary_ids)


def test_materialized_tables_stay_in_scratch_root_until_scope_exit(spark):
    with scratch_scope(spark):
        (path,) = materialize(rows(spark, 1)).inputFiles()
        path = path.removeprefix("file://")
        assert path.startswith(get_scratch_root(spark).removeprefix("file:"))
        assert os.path.exists(path)
    assert not os.path.exists(path)
