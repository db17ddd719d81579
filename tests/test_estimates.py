"""Validate sketch estimates against exact results and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, concat, count_if, lit

from tests.compare import assert_rows, collect_rows
from tests.model import Data, feeds, sites, state, stories
from tests.model.data import group_by, md5, remove_line_breaks
from tests.tables import make_sighting, write_tables
from wiredesk.operators.key_filter import build_bloom_filter, probe_bloom_filter
from wiredesk.queries import models, reports
from wiredesk.queries.state import known_key_filter
from wiredesk.sources.store import TableStore


@pytest.fixture(scope="module")
def large(samples):
    return Data(samples / "sf0.1")


def area_under_roc(rows, label_col, probability_col):
    negatives = sorted(row[probability_col] for row in rows if not row[label_col])
    positives = [row[probability_col] for row in rows if row[label_col]]
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def get_reported_metric(spark, store_dir):
    (row,) = collect_rows(TableStore(spark, str(store_dir)).read(models.METRICS))
    return row["value"]


def test_active_key_estimates_are_within_five_percent(spark, large):
    daily_groups = group_by(
        [
            r.plus(space=r.gate_key.split(":")[0], day=r.seen_at.date())
            for r in large.sightings
        ],
        "space",
        "day",
    )
    estimates = collect_rows(reports.approx_active_keys(spark, large.folder))
    assert sorted((row["key_space"], row["seen_date"]) for row in estimates) == sorted(
        daily_groups
    )
    cumulative_keys = {space: set() for space, _ in daily_groups}
    for row in sorted(estimates, key=lambda row: row["seen_date"]):
        daily_keys = {
            r.gate_key for r in daily_groups[row["key_space"], row["seen_date"]]
        }
        cumulative_keys[row["key_space"]] |= daily_keys
        assert row["daily_keys"] == pytest.approx(len(daily_keys), rel=0.05, abs=2)
        assert row["keys_so_far"] == pytest.approx(
            len(cumulative_keys[row["key_space"]]), rel=0.05, abs=2
        )


def test_active_keys_update_incrementally_from_saved_sketches(spark, tmp_path):
    for day, keys in ((3, ["k:a", "k:b", ""]), (4, ["k:b", "k:c"])):
        rows = [
            {**make_sighting(1, key, "v"), "seen_at": datetime(2025, 3, day)}
            for key in keys
        ]
        input_dir = write_tables(tmp_path / str(day), sightings=rows)
        estimates_df = reports.approx_active_keys(spark, input_dir, f"{tmp_path}/store")
    counts = [
        (row.key_space, row.daily_keys, row.keys_so_far)
        for row in estimates_df.collect()
    ]
    assert sorted(counts) == [("", 1, 1), ("k", 2, 2), ("k", 2, 3)]


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, large):
    latencies = {}
    for site, requests in sites.group_by_site(large).items():
        delays = [
            row.first_reply.replied_at - row.sent_at
            for row in requests
            if row.first_reply
        ]
        if delays_ms := sorted(
            d / timedelta(milliseconds=1) for d in delays if d.days >= 0
        ):
            latencies[site] = delays_ms
    estimates = collect_rows(reports.approx_reply_latency(spark, large.folder))
    assert sorted(row["site_name"] for row in estimates) == sorted(latencies)
    for row in estimates:
        values = latencies[row["site_name"]]
        assert row["reply_count"] == len(values)
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    keys_df = spark.range(200_000).withColumn("key", concat(lit("content:"), "id"))
    is_known = col("id") < 100_000
    build_bloom_filter(keys_df.where(is_known), "key").write.parquet(
        f"{tmp_path}/filter"
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("filter/*")) <= 4 * 100_000

    probed_df = probe_bloom_filter(
        keys_df, "key", spark.read.parquet(f"{tmp_path}/filter")
    )
    hits = dict(probed_df.groupBy(is_known).agg(count_if("maybe_known")).collect())
    assert hits[True] == 100_000
    assert hits[False] < 100


def test_known_key_filter_checks_incoming_stories_against_stored_keys(spark, data):
    expected = [
        rows[0].plus(
            story_count=len(rows),
            maybe_known="md5" in state.fields_by_state_key(data).get(key, {}),
        )
        for key, rows in group_by(stories.readable(data), "content_key").items()
    ]
    assert_rows(known_key_filter(spark, data.folder), expected)


def test_subject_tagger_meets_accuracy_threshold_on_holdout(spark, large, tmp_path):
    labels = {
        row.content_key: "".join(row.subjects[:1]) or None
        for row in stories.readable(large)
        if row.guid
    }
    rows = collect_rows(models.subject_tagger(spark, large.folder, str(tmp_path)))
    assert sorted((row["content_key"], row["true_subject"]) for row in rows) == sorted(
        (key, label)
        for key, label in labels.items()
        if label is None or md5(key)[0] in "0123"
    )
    assert {row["predicted_subject"] for row in rows} <= set(labels.values()) - {None}
    correct = [
        row["predicted_subject"] == row["true_subject"]
        for row in rows
        if row["true_subject"]
    ]
    assert sum(correct) / len(correct) >= 0.70
    assert get_reported_metric(spark, tmp_path) == pytest.approx(
        sum(correct) / len(correct)
    )


def test_change_forecast_meets_auc_threshold_on_holdout(spark, large, tmp_path):
    forecast_df = models.feed_change_forecast(spark, large.folder, str(tmp_path))
    holdout = [
        p for p in feeds.feed_gate(large) if p.fetched_at >= models.DEFAULT_CUTOFF
    ]
    expected = [
        poll.plus(changed=poll.status == "updated")
        for poll in holdout
        if poll.status != "new"
    ]
    assert_rows(forecast_df.drop("change_probability"), expected)
    auc = area_under_roc(collect_rows(forecast_df), "changed", "change_probability")
    assert auc >= 0.70
    assert get_reported_metric(spark, tmp_path) == pytest.approx(auc)


def test_failure_risk_meets_auc_threshold_on_holdout(spark, large, tmp_path):
    risk_df = models.request_failure_risk(spark, large.folder, str(tmp_path))
    holdout = [
        r for r in sites.reply_outcomes(large) if r.sent_at >= models.DEFAULT_CUTOFF
    ]
    expected = [
        r.plus(failed=not sites.is_success(r.first_reply))
        for r in holdout
        if r.first_reply
    ]
    assert_rows(risk_df.drop("failure_probability"), expected)
    auc = area_under_roc(collect_rows(risk_df), "failed", "failure_probability")
    assert auc >= 0.65
    assert get_reported_metric(spark, tmp_path) == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_predictions(spark, data, configure, tmp_path):
    holdout_ids = {
        r.arrival_id for r in stories.readable(data) if md5(r.content_key)[0] in "0123"
    }
    relabelled = [
        (
            row.plus(story_xml=row.story_xml.replace(' Value="', ' Value="Other '))
            if row.arrival_id in holdout_ids
            else row
        )
        for row in data.story_docs
    ]
    input_dir = write_tables(
        tmp_path, publishers=data.publishers, story_docs=relabelled
    )
    baseline_rows = collect_rows(models.subject_tagger(spark, data.folder))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rerun_df = models.subject_tagger(spark, input_dir)
    assert not rerun_df.where(col("true_subject").startswith("Other ")).isEmpty()
    assert_rows(rerun_df.drop("true_subject"), baseline_rows)


def test_poll_body_does_not_leak_into_its_own_forecast(spark, data, tmp_path):
    holdout = [
        p for p in feeds.feed_gate(data) if p.fetched_at >= models.DEFAULT_CUTOFF
    ]
    last_ids = {
        polls[-1].poll_id
        for polls in group_by(feeds.feed_gate(data), "feed_key").values()
    }
    bodies = {
        poll.poll_id: remove_line_breaks(poll.body).replace(
            poll.texts[0], poll.texts[0] * 2
        )
        for poll in holdout
        if poll.poll_id in last_ids and poll.status == "same"
    }
    altered = [
        row.plus(body=bodies.get(row.poll_id, row.body)) for row in data.feed_polls
    ]
    input_dirs = [
        data.folder,
        write_tables(tmp_path, publishers=data.publishers, feed_polls=altered),
    ]
    baseline_df, rerun_df = (
        models.feed_change_forecast(spark, path) for path in input_dirs
    )
    assert rerun_df.where("changed").count() > baseline_df.where("changed").count()
    assert_rows(rerun_df.drop("changed"), collect_rows(baseline_df))


def test_future_replies_do_not_leak_into_failure_risk(spark, data, tmp_path):
    cutoff = datetime(2025, 3, 15)
    altered = [
        row.plus(http_code=500) if row.replied_at >= cutoff else row
        for row in data.site_replies
    ]
    unchanged_tables = {
        "site_requests": data.site_requests,
        "subscribers": data.subscribers,
    }
    input_dirs = [
        data.folder,
        write_tables(tmp_path, site_replies=altered, **unchanged_tables),
    ]
    ids_sent_by_cutoff = [
        row.request_id for row in data.site_requests if row.sent_at <= cutoff
    ]
    baseline_df, rerun_df = (
        models.request_failure_risk(spark, path)
        .where(col("request_id").isin(ids_sent_by_cutoff))
        .drop("failed")
        for path in input_dirs
    )
    assert not baseline_df.isEmpty()
    assert_rows(rerun_df, collect_rows(baseline_df))
