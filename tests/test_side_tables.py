"""Tests for query side outputs: error tables, payloads and files."""

import json

import pytest

from tests import model
from tests.compare import collect_rows
from wiredesk.cli import QUERIES
from wiredesk.plans import tables
from wiredesk.sources.store import TableStore


@pytest.fixture
def written(spark, data, tmp_path):
    """Return a function that runs a query and collects the rows of one table in its store."""

    def run_query(query_name, table):
        QUERIES[query_name](spark, data.folder, output_dir=str(tmp_path))
        return collect_rows(TableStore(spark, str(tmp_path)).read(table))

    return run_query


def assert_errors(errors, id_column, expected):
    """Assert that the error rows match the expected (id, reason, text) tuples, in any order."""
    actual = [
        (json.loads(row["subject"])[id_column], row["reason"], row["text"])
        for row in errors
    ]
    assert expected
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_invalid_sightings_are_written_to_error_table(written, data):
    errors = written("gate_by_mode", tables.ERRORS)
    reference_rows = model.expected("gate_by_mode", data)
    expected = [row.gate_key for row in reference_rows for _ in range(row.error_count)]
    assert sorted(json.loads(row["subject"])["gate_key"] for row in errors) == sorted(
        expected
    )
    assert expected


def test_reserved_category_name_is_written_to_error_table(written):
    expected = [("publishers:late:town", "reserved_category", "md5")]
    assert_errors(written("story_attribution", tables.ERRORS), "pub_key", expected)


def parse_id(text):
    return int(text) if text.isdecimal() and str(int(text)) == text else text


def assert_payloads(outbox, key_columns, expected):
    """Assert that each request's JSON payload matches its expected non-null fields.

    ``expected`` maps a tuple of ``key_columns`` values to that request's fields.
    """
    assert len(outbox) == len(expected) > 0
    for row in outbox:
        fields = expected[tuple(row[name] for name in key_columns)]
        assert json.loads(row["payload"]) == {
            k: v for k, v in fields.items() if v is not None
        }


def test_upload_payloads(written, data):
    expected = {
        (row.arrival_id, row.sub_key, row.pos): {
            "post_id": "{post_id}",
            "postlocation": row.api_url + "posts/{post_id}",
            "guid": row.image_guid,
            "name": row.upload_name,
            "source": row.source_url,
            "mimetype": row.mimetype,
            "caption": row.caption,
            "featured": json.dumps(row.featured),
            "author": row.userid,
            "date": row.post_date,
        }
        for row in model.expected("media_uploads", data)
    }
    outbox = written("media_uploads", tables.OUTBOX)
    assert_payloads(outbox, ["arrival_id", "sub_key", "seq"], expected)


def test_duplicate_report_is_written_as_tsv(spark, data, tmp_path):
    QUERIES["duplicate_report"](spark, data.folder, str(tmp_path))
    text = "".join(
        path.read_text("utf-8") for path in sorted(tmp_path.glob("duplicates/part-*"))
    )
    report = sorted(
        model.expected("duplicate_report", data), key=lambda row: row.site_name
    )
    delimiters_to_spaces = str.maketrans("\t\r\n", "   ")
    assert [line.split("\t") for line in text.split("\n")[:-1]] == [
        [
            row.site_name,
            str(row.line_no),
            "DUPLICATE" * row.flagged,
            row.line.translate(delimiters_to_spaces),
        ]
        for row in report
    ]
