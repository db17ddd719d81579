"""The record job from run to run: late and repeated rows, and how little of the logs it judges."""

import json
import random
from datetime import datetime

import pytest
from tests.compare import read_error_reasons, collect_rows, read_state_fields
from tests.tables import make_reply, make_request, write_tables
from wiredesk import cli
from wiredesk.operators import replies
from wiredesk.operators.key_filter import FILTER_KEYS_SETTING
from wiredesk.plans import tables
from wiredesk.sources.store import TableStore


@pytest.fixture
def record(spark, tmp_path):
    """Return a function that runs the ``record`` command on the given logs, reusing one store."""

    def run_command(*options, **logs):
        input_dir = write_tables(tmp_path / "input", **logs)
        cli.main(
            ["record", "--input", input_dir, "--output", f"{tmp_path}/store", *options]
        )
        return TableStore(spark, f"{tmp_path}/store")

    return run_command


def make_success_reply(request_id, **attempt):
    return make_reply(request_id, 201, json.dumps({"id": 1000 + request_id}), **attempt)


def recorded_ids(store):
    return sorted(
        int(value)
        for (_, name), value in read_state_fields(store).items()
        if name == "id"
    )


def test_handles_out_of_order_requests_and_replies(record):
    request_log = [make_request(1), make_request(2), make_request(4), make_request(200)]
    reply_log = [make_reply(2, 500), make_success_reply(3), make_reply(4, 500)]
    store = record(site_requests=request_log, site_replies=reply_log)
    assert (recorded_ids(store), read_error_reasons(store, tables.ERRORS)) == ([], [])

    request_log += [make_request(3)]
    reply_log += [
        make_success_reply(1),
        make_success_reply(2, attempt=2),
        make_reply(4, 500, attempt=2),
        make_reply(9, 200),
    ]
    store = record(site_requests=request_log, site_replies=reply_log)
    assert recorded_ids(store) == [1001, 1002, 1003]
    assert (
        record(site_requests=request_log * 2, site_replies=reply_log * 2).last_batch
        == 2
    )

    reply_log += [make_reply(4, 500, attempt=3), make_reply(9, 200, attempt=2)]
    store = record(site_requests=request_log, site_replies=reply_log)
    assert read_error_reasons(store, tables.ERRORS) == [("reply", "refused")]
    assert [
        row["request_id"] for row in collect_rows(store.read(tables.REFUSAL_LOG))
    ] == [4]
    unmatched = (
        json.loads(row["subject"]) for row in collect_rows(store.read(tables.UNROUTED))
    )
    assert sorted(tuple(ids.values()) for ids in unmatched) == [(3, 1), (9, 1), (9, 2)]


def test_incremental_run_processes_only_requests_with_new_replies(
    record, configure, monkeypatch
):
    late_ids = [*range(300, 330), 777]
    next_day = {"replied_at": datetime(2025, 3, 10)}
    logs = {
        "site_requests": [make_request(request_id) for request_id in range(1000)],
        "site_replies": [
            make_success_reply(n) | (next_day if n in late_ids else {})
            for n in range(1000)
        ],
    }
    assert len(
        recorded_ids(record("--until", "2025-03-09T02:45", **logs))
    ) == 1000 - len(late_ids)

    original_request_outcomes = replies.request_outcomes
    processed_ids = []

    def capture_request_ids(*dfs):
        processed_ids.extend(
            sorted(row.request_id for row in df.collect()) for df in dfs
        )
        return original_request_outcomes(*dfs)

    monkeypatch.setattr(replies, "request_outcomes", capture_request_ids)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", FILTER_KEYS_SETTING: 20})
    assert recorded_ids(record(**logs)) == list(range(1000, 2000))
    assert processed_ids == [late_ids, late_ids]
