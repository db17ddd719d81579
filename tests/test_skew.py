"""Skewed keys must be distributed across tasks without changing any results."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from tests import model
from tests.compare import assert_rows, collect_rows
from tests.tables import item, make_poll, publisher, write_tables
from wiredesk.cli import QUERIES
from wiredesk.operators import ordered
from wiredesk.operators.feeds import split_polls
from wiredesk.operators.joins import (
    bloom_left_join,
    broadcast_or_bloom_join,
    lookup_join,
    salted_join,
    filter_by_keys,
)
from wiredesk.operators.key_filter import DEFAULT_FILTER_KEYS, FILTER_KEYS_SETTING
from wiredesk.operators.ordered import (
    SLICE_ROWS_SETTING,
    running_count_if,
    running_max,
    latest,
    with_running_aggregates,
)
from wiredesk.operators.registry import filter_usable_publishers
from wiredesk.sources.scratch import materialize
from wiredesk.sources.tables import InputTables


@pytest.fixture(scope="module")
def skewed_rows():
    """Build rows where a third share one hot key and positions are clustered, with two outliers."""
    rng = random.Random(1)
    positions = rng.sample(range(-500, 5000), 3000 - 2) + [-(2**62), 2**62]
    return [
        {
            "key": rng.choice(["hot", None, f"k{rng.randrange(300)}"]),
            "at": position,
            "value": rng.randrange(100) if rng.random() < 0.02 else None,
        }
        for position in positions
    ]


@pytest.fixture
def slice_at(configure, monkeypatch):
    """Yield a slice size setter for small tables, and assert on teardown that a key was sliced."""
    carried_spy = Mock(wraps=ordered._carried)
    monkeypatch.setattr(ordered, "_carried", carried_spy)
    yield lambda num_rows: configure(
        {SLICE_ROWS_SETTING: num_rows, "spark.sql.shuffle.partitions": 1000}
    )
    assert carried_spy.called


def create_events_df(spark, rows):
    return materialize(spark.createDataFrame(rows, "key string, at bigint, value int"))


def reference_scan(rows, initial_state=None):
    values_by_key = {key: [value] for key, value in (initial_state or {}).items()}
    for row in sorted(rows, key=lambda row: row["at"]):
        values = values_by_key.setdefault(row["key"], [])
        last = values[-1] if values else None
        yield {**row, "last": last, "top": max(values, default=None), "n": len(values)}
        values += [] if row["value"] is None else [row["value"]]


@pytest.mark.parametrize("slice_rows", [1, 10, 400])
def test_slicing_preserves_running_aggregates(spark, slice_at, skewed_rows, slice_rows):
    slice_at(slice_rows)
    aggregates = {
        "last": latest("value"),
        "top": running_max("value"),
        "n": running_count_if(isnotnull("value")),
    }
    result = with_running_aggregates(
        create_events_df(spark, skewed_rows), ["key"], ["at"], aggregates
    )
    assert_rows(result, reference_scan(skewed_rows))


@pytest.mark.parametrize("copies_of_one_row", [0, 4000])
def test_slicing_handles_duplicates_and_initial_state(
    spark, slice_at, skewed_rows, copies_of_one_row
):
    slice_at(10)
    initial_state = {"hot": 98, "k1": 5, "unseen": 1}
    result = with_running_aggregates(
        create_events_df(spark, skewed_rows * 2 + skewed_rows[:1] * copies_of_one_row),
        ["key"],
        ["at"],
        {"last": latest("value"), "top": running_max("value")},
        start=spark.createDataFrame(initial_state.items(), "key string, value int"),
        distinct=True,
    )
    assert_rows(result, reference_scan(skewed_rows, initial_state))


def test_running_count_rejects_distinct(spark):
    with pytest.raises(ValueError, match="repeated rows"):
        with_running_aggregates(
            spark.range(1),
            ["id"],
            ["id"],
            {"n": running_count_if(lit(True))},
            distinct=True,
        )


def test_sliced_result_is_recomputed_after_executor_loss(spark, slice_at, data):
    slice_at(2)
    expected = model.expected("story_gate", data)
    result = QUERIES["story_gate"](spark, data.folder)
    assert_rows(result, expected)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows(result, expected)


def test_hot_key_is_distributed_across_tasks(spark, configure):
    configure(
        {
            SLICE_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": 24})
    df = spark.range(20_000).withColumn("key", lit("hot"))
    result = with_running_aggregates(
        materialize(df), ["key"], ["id"], {"last": latest("id")}
    )
    rows = collect_rows(result.withColumn("task", spark_partition_id()))
    assert all(row["last"] == (row["id"] - 1 if row["id"] else None) for row in rows)
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 5


def test_lookup_join_on_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 10 == 0, col("id")).otherwise(-1)
    df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    df = materialize(df)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_distributes_many_to_many_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(410).withColumn("key", greatest("id", lit(399)))
    joined_df = salted_join(
        df, materialize(df.withColumnRenamed("id", "partner")), "key"
    )
    rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert sorted((row["id"], row["partner"]) for row in rows) == [
        (a, b) for a in range(410) for b in range(410) if max(a, 399) == max(b, 399)
    ]
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 3


def test_hot_feed_parsing_is_distributed_across_tasks(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    polls = [make_poll(poll_id, "hot", item("g")) for poll_id in range(400)]
    inputs = InputTables(
        spark, write_tables(tmp_path, publishers=[publisher("hot")], feed_polls=polls)
    )
    items_df = split_polls(
        inputs.feed_polls, filter_usable_publishers(inputs.publishers), distinct=False
    )
    rows_per_task = Counter(
        row[0] for row in items_df.select(spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 400
    assert max(rows_per_task.values()) < 400 / 4


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("filter_keys", [DEFAULT_FILTER_KEYS, 3])
def test_join_results_are_independent_of_size_thresholds(
    spark, configure, threshold, filter_keys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            FILTER_KEYS_SETTING: filter_keys,
        }
    )
    texts_df = materialize(spark.range(50).withColumn("text", col("id").cast("string")))
    lookup_df = materialize(
        spark.range(0, 70, 7).select(col("id").cast("int"), lit(1).alias("n"))
    )
    expected = [{"id": n, "text": str(n), "n": None if n % 7 else 1} for n in range(50)]
    assert_rows(bloom_left_join(texts_df, lookup_df, "id"), expected)
    assert_rows(broadcast_or_bloom_join(lookup_df, texts_df, "id"), expected[::7])
    assert_rows(filter_by_keys(texts_df, "id", lookup_df.select("id")), expected[::7])


@pytest.mark.parametrize(
    "name",
    [
        "gate_by_mode",
        "gate_with_reset",
        "post_updates",
        "story_versions",
        "site_outages",
        "duplicate_report",
        "taxonomy_gaps",
    ],
)
def test_query_results_are_unchanged_by_key_slicing(spark, slice_at, data, name):
    slice_at(2)
    assert_rows(QUERIES[name](spark, data.folder), model.expected(name, data))


@pytest.mark.parametrize(
    "name",
    [
        "delivery_resume",
        "failure_recovery",
        "state_merge",
        "feed_delivery_run",
        "story_tag_ids",
    ],
)
def test_query_results_are_unchanged_without_auto_broadcast(
    spark, configure, data, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows(QUERIES[name](spark, data.folder), model.expected(name, data))
