"""Tables that are small on disk but large in memory must not be broadcast."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, raise_error

from wiredesk.operators import key_filter
from wiredesk.operators.joins import broadcast_or_bloom_join, lookup_join
from wiredesk.sources.scratch import run_concurrently, materialize
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import estimate_scan_bytes

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
NUM_ROWS = 40_000


@pytest.fixture
def long_keys(spark, configure):
    """Return 20 MB of keys that compress to below the 3 MB broadcast threshold on disk."""
    configure({BROADCAST_THRESHOLD_KEY: "3m"})
    keys_df = materialize(
        spark.range(NUM_ROWS).select(lpad(F.hex("id"), 500, "k").alias("key"))
    )
    assert estimate_scan_bytes(keys_df) < 3 * 2**20
    return keys_df


def get_executed_plan(df):
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_materialize_does_not_broadcast_based_on_file_size(long_keys, written_plans):
    counts_df = long_keys.groupBy("key").count()
    assert (
        materialize(lookup_join(long_keys, counts_df, ["key"], "inner")).count()
        == NUM_ROWS
    )
    assert "Broadcast" not in written_plans[-1]


def test_broadcast_thresholds_are_restored_after_concurrent_and_failed_writes(
    spark, configure
):
    configure({BROADCAST_THRESHOLD_KEY: "7m"})
    failing_df = spark.range(1).select(
        raise_error("made-up fault").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="made-up fault"):
        run_concurrently(
            spark, lambda: materialize(spark.range(9)), lambda: materialize(failing_df)
        )
    assert (
        spark.conf.get(BROADCAST_THRESHOLD_KEY),
        spark.conf.get(ADAPTIVE_BROADCAST_THRESHOLD_KEY, None),
    ) == ("7m", None)


def test_bloom_filter_is_sized_by_distinct_key_count(spark, configure, written_plans):
    configure({key_filter.FILTER_KEYS_SETTING: 100})
    keys_df = spark.range(1000).select((col("id") % 10).alias("id"))
    filtered_df = key_filter.bloom_prefilter(spark.range(50), ["id"], keys_df)
    assert sorted(row.id for row in filtered_df.collect()) == list(range(10))
    assert not written_plans


def test_commit_does_not_broadcast_based_on_file_size(
    spark, long_keys, written_plans, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    table = Table("joined")
    store.commit(
        {table: long_keys.join(long_keys.groupBy("key").count(), "key", "left")}
    )
    assert "Broadcast" not in written_plans[-1]
    assert store.read(table).count() == NUM_ROWS


def test_uses_sort_merge_join_when_uncompressed_keys_exceed_threshold(long_keys):
    joined_df = broadcast_or_bloom_join(
        long_keys, materialize(long_keys.withColumn("text", lit("t"))), "key"
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert joined_df.count() == NUM_ROWS
