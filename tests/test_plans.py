"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit

from tests import model
from tests.compare import assert_rows
from wiredesk.cli import QUERIES
from wiredesk.operators import key_filter
from wiredesk.operators.key_filter import (
    DEFAULT_FILTER_KEYS,
    FILTER_KEYS_SETTING,
    bloom_prefilter,
)
from wiredesk.operators.state import build_field_writes, get_stored_records
from wiredesk.plans import tables
from wiredesk.plans.ingest import Ingest
from wiredesk.sources.buckets import BUCKETS_SETTING
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables


def explain_query(spark, data, query_name):
    execution = QUERIES[query_name](spark, data.folder)._jdf.queryExecution()
    return spark._jvm.PythonSQLUtils.explainString(execution, "formatted")


def operators(plan, name_pattern):
    return len(re.findall(rf"^\(\d+\) {name_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ["content_gate", "sequence_gate", "gate_with_reset"])
def test_change_detection_and_deduplication_share_one_shuffle(spark, data, name):
    assert operators(explain_query(spark, data, name), "Exchange") == 1


@pytest.mark.parametrize("name", ["content_gate", "sequence_gate"])
def test_change_detection_without_resets_pushes_down_kind_filter(spark, data, name):
    assert "EqualTo(kind,seen)" in explain_query(spark, data, name)


@pytest.mark.parametrize(
    "name", ["site_reliability", "incomplete_deliveries", "approx_reply_latency"]
)
def test_site_reports_prune_payload_and_body_columns(spark, data, name):
    schemas = " ".join(re.findall("ReadSchema: .*", explain_query(spark, data, name)))
    assert "payload" not in schemas
    assert "reply_body" not in schemas


def test_subscription_patterns_use_equi_join(spark, data):
    plan = explain_query(spark, data, "subscriber_routes")
    assert operators(plan, "(BroadcastHashJoin|SortMergeJoin)") == 1
    assert "StringStartsWith(sub_key,subscribers:)" in plan


def test_item_parsing_supports_codegen(spark, data, configure):
    configure({"spark.sql.codegen.factoryMode": "CODEGEN_ONLY"})
    assert not Ingest.of_all(InputTables(spark, data.folder)).items.isEmpty()


def initial_plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def get_scanned_files(df, column):
    """Return the files read, after pruning, by the scans in ``df`` that include ``column``."""
    leaves = initial_plan(df).collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    rdds = (
        scan.inputRDD()
        for scan in scans
        if f"{column}:" in scan.schema().catalogString()
    )
    partitions = (partition for rdd in rdds for partition in rdd.partitions())
    return {
        file.filePath().toString()
        for partition in partitions
        for file in partition.files()
    }


def find_shuffles(node):
    """Yield (partitioning keys, columns, subplan text) for each exchange in a physical plan."""
    if node.nodeName() == "Exchange":
        keys = node.outputPartitioning().toString()
        schema = node.schema().catalogString()
        yield set(re.findall(r"(\w+)#", keys)), set(
            re.findall(r"(\w+):", schema)
        ), node.toString()
    children = node.children()
    for index in range(children.size()):
        yield from find_shuffles(children.apply(index))


@pytest.fixture
def shuffles_of(spark, data, configure, monkeypatch):
    """Return a function that runs a job and collects the exchanges of every table it writes.

    Automatic broadcast joins are disabled so that all tables are planned as if they were large.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = []
    original_write = DataFrameWriter.parquet

    def capture_shuffles(writer, path):
        shuffles.extend(find_shuffles(initial_plan(writer._df)))
        original_write(writer, path)

    def run_query(query_name):
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles)
        assert_rows(
            QUERIES[query_name](spark, data.folder), model.expected(query_name, data)
        )
        return shuffles

    return run_query


@pytest.fixture
def screened_groups(monkeypatch):
    """Capture (DataFrame, output directory name) for each separately Bloom-filtered file group."""
    groups = []

    def capture_group(df):
        materialized_df = materialize(df)
        if "bit_or(" in initial_plan(df).toString():
            groups.append((df, materialized_df.inputFiles()[0].split("/")[-2]))
        return materialized_df

    monkeypatch.setattr(key_filter, "materialize", capture_group)
    return groups


@pytest.mark.parametrize("filter_keys", [DEFAULT_FILTER_KEYS, 25])
def test_delivery_job_prefilters_unchanged_text_before_shuffling(
    shuffles_of, screened_groups, configure, filter_keys
):
    configure(
        {FILTER_KEYS_SETTING: filter_keys, "spark.sql.maxMetadataStringLength": 1000}
    )
    unfiltered_shuffles = []
    metadata_shuffle_keys = set()
    shuffles = shuffles_of("feed_delivery_run")
    assert bool(screened_groups) == (filter_keys < DEFAULT_FILTER_KEYS)
    prefilter_markers = ["bit_or(", *(dir_name for _, dir_name in screened_groups)]
    for keys, columns, subplan in shuffles:
        if columns.isdisjoint({"body", "document", "story_text", "item_xml"}):
            metadata_shuffle_keys |= keys
        elif not any(marker in subplan for marker in prefilter_markers):
            unfiltered_shuffles.append((keys, columns))
        else:
            assert keys <= {"poll_id", "pos", "fetch_id"}
    assert metadata_shuffle_keys >= {
        "feed_key",
        "entry_key",
        "content_key",
        "delivered_key",
    }
    # Every poll must be parsed once, and is joined to its publisher's settings on poll_id.
    assert unfiltered_shuffles == [({"poll_id"}, {"poll_id", "fetched_at", "body"})]


def test_bloom_prefilter_splits_files_into_groups_when_keys_exceed_capacity(
    spark, configure, screened_groups
):
    configure({FILTER_KEYS_SETTING: 100})
    texts_df = materialize(
        spark.range(1200, numPartitions=12).withColumn("text", F.hex("id"))
    )
    keys_df = materialize(spark.range(0, 2000, 4))
    matched_ids = {
        row.id for row in bloom_prefilter(texts_df, ["id"], keys_df).collect()
    }
    assert matched_ids >= set(range(0, 1200, 4))
    assert len(matched_ids) < 305
    file_groups = [get_scanned_files(df, "text") for df, _ in screened_groups]
    assert [len(files) for files in file_groups] == [4, 4, 4]
    assert len(set.union(*file_groups)) == 12


def test_bloom_prefilter_supports_inputs_other_than_plain_scans(spark, configure):
    configure({FILTER_KEYS_SETTING: 100})
    dfs = [materialize(spark.range(start, 600, 2, numPartitions=1)) for start in (0, 1)]
    filtered_df = bloom_prefilter(
        dfs[0].union(dfs[1]), ["id"], materialize(spark.range(0, 600, 3))
    )
    assert sorted(row.id for row in filtered_df.collect()) == list(range(0, 600, 3))


@pytest.mark.parametrize("buckets", [3, 16])
def test_state_lookup_prunes_to_one_key_space_without_shuffling_state(
    spark, configure, tmp_path, buckets
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKETS_SETTING: buckets})
    store_dir = f"{tmp_path}/it's a 100% state"
    spaces = lit(["feeds", "content", "delivered", "x"])
    keys_df = spark.range(40).withColumn("space", explode(spaces))
    keys_df = materialize(
        keys_df.withColumn("content_key", concat_ws(":", "space", "id"))
    )
    store = TableStore(spark, store_dir, compact_after=2)
    for batch in range(3):
        batch_df = keys_df.where(col("id") >= 10 * batch)
        fields = {"md5": lit(batch)}
        writes_df = build_field_writes(
            batch_df, "content_key", fields, log="test", write_id="id"
        )
        store.commit({tables.STATE: writes_df})

    configure({BUCKETS_SETTING: 5})
    state = tables.load_state(TableStore(spark, store_dir))
    lookup_df = keys_df.where("id % 10 = 5")
    stored_df = get_stored_records(state, lookup_df, "content_key", digest="md5")
    assert all(
        "field_value" not in subplan
        for _, _, subplan in find_shuffles(initial_plan(stored_df))
    )
    assert {
        "/".join(path.split("/")[-4:-1])
        for path in get_scanned_files(stored_df, "field_value")
    } == {
        "fields_snapshots/batch=2/key_space=content",
        "fields/batch=3/key_space=content",
    }
    expected = {
        "content:5": "0",
        "content:15": "1",
        "content:25": "2",
        "content:35": "2",
    }
    assert dict(stored_df.collect()) == expected


def test_stories_fan_out_once_and_only_subjects_join_taxonomy(shuffles_of):
    shuffles = shuffles_of("story_delivery")
    # One salted shuffle for deliverable subscriptions and one for rejected subscriptions.
    assert (
        sum(
            "_salt" in keys and "content_key" in columns
            for keys, columns, _ in shuffles
        )
        == 2
    )
    (subjects_plan,) = [
        subplan
        for keys, columns, subplan in shuffles
        if {"tax_key", "catid"} <= columns
    ]
    assert "size(subjects" in subjects_plan
