"""Helpers for building small input tables. All publishers, sites and content are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from wiredesk.sources.tables import SCHEMAS

# This local time does not exist in the test session's time zone (DST gap).
DEFAULT_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 7, 999000)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path, table_name, rows):
    """Write dict rows to Parquet. Missing timestamps use DEFAULT_TIMESTAMP; other missing fields are null."""
    columns = dict(column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    defaults = {
        column: DEFAULT_TIMESTAMP for column in columns if column.endswith("_at")
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{**defaults, **row} for row in rows], schema), path
    )


def write_tables(directory, **tables):
    """Write all input tables to a directory, using empty tables for any not provided."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def publisher(feed, **overrides):
    return {
        "pub_key": f"publishers:{feed}",
        "pubid": "1",
        "url": f"http://feeds.example/{feed}",
        "cat": "News",
        "item_element": "item",
        "feed_type": "RSS",
        "source_name": "Gazette",
        "source_type": "local",
        "phase_type": "SinglePhase",
        "update_check_type": "content",
        **overrides,
    }


def make_wire_publisher(feed, **overrides):
    defaults = {"item_element": "entry", "feed_type": "AP", "phase_type": "MultiPhase"}
    return publisher(feed, **{**defaults, **overrides})


def make_subscriber(site, feed, **overrides):
    return {
        "sub_key": f"subscribers:{site}:{feed}",
        "sub_type": "WordPress",
        "site_name": site,
        "userid": "3",
        "api_url": f"https://{site}.example/",
        "catid": "5",
        "catname": "News",
        **overrides,
    }


def make_poll(poll_id, feed, *items, **overrides):
    body = f"<rss><built>{poll_id}</built>{''.join(items)}</rss>"
    return {
        "poll_id": poll_id,
        "pub_key": f"publishers:{feed}",
        "body": body,
        **overrides,
    }


def make_arrival(arrival_id, feed, xml):
    return {"arrival_id": arrival_id, "pub_key": f"publishers:{feed}", "story_xml": xml}


def make_sighting(sighting_id, gate_key, value, mode="content", kind="seen"):
    key_fields = {"sighting_id": sighting_id, "gate_key": gate_key}
    return {**key_fields, "kind": kind, "compare_mode": mode, "seen_value": value}


def make_state_write(write_id, state_key, field_name, field_value, op="set"):
    key_fields = {"write_id": write_id, "state_key": state_key}
    return {
        **key_fields,
        "field_name": field_name,
        "field_value": field_value,
        "op": op,
    }


def make_request(request_id, kind="post", **overrides):
    return {
        "request_id": request_id,
        "sub_key": "subscribers:north:town",
        "kind": kind,
        "delivered_key": f"delivered:WordPress:north:Gazette:content:local:r{request_id}",
        "content_key": f"content:local:r{request_id}",
        "feed_key": "feeds:town",
        "endpoint": f"https://north.example/{kind}/",
        **overrides,
    }


def make_reply(request_id, http_code, body=None, location=None, attempt=1):
    key_fields = {"request_id": request_id, "attempt": attempt}
    return {
        **key_fields,
        "http_code": http_code,
        "reply_body": body,
        "reply_location": location,
    }


def make_answer(delivered_key, kind, http_code, body=None, location=None, **overrides):
    key_fields = {
        "delivered_key": delivered_key,
        "kind": kind,
        "seq": 0,
        "try_no": 1,
        "attempt": 1,
    }
    return {
        **key_fields,
        **overrides,
        "http_code": http_code,
        "reply_body": body,
        "reply_location": location,
    }


def item(guid, title="A title", text="Some text"):
    content_xml = f"<title>{title}</title><description>{text}</description>"
    return f"<item><guid>{guid}</guid>{content_xml}</item>"


def entry(guid, updated, *links):
    enclosures = "".join(f'<link rel="enclosure" href="{link}"/>' for link in links)
    metadata = f"<id>urn:publicid:wire.example:{guid}</id><updated>{updated}</updated>"
    return f"<entry>{metadata}{enclosures}</entry>"


def nitf_xml(
    headline,
    content='<block id="Main"><p>Text</p></block>',
    head="",
    norm="20250304T091500Z",
):
    return (
        f'<nitf><head><docdata><date.issue norm="{norm}"/></docdata></head><body>'
        f"<body.head><hedline><hl1>{headline}</hl1></hedline>{head}</body.head>"
        f"<body.content>{content}</body.content></body></nitf>"
    )


def wire_story_xml(guid, sequence_no, body=None, subjects=()):
    classifications = "".join(
        f'<cm:SubjectClassification Authority="AP Subject" Value="{subject}"/>'
        for subject in subjects
    )
    return (
        f"<entry><cm:ContentMetadata>{classifications}</cm:ContentMetadata><nm:NewsManagement>"
        f"<nm:ManagementId>{guid}</nm:ManagementId>"
        f"<nm:ManagementSequenceNumber>{sequence_no}</nm:ManagementSequenceNumber></nm:NewsManagement>"
        f"<content>{body or nitf_xml(f'Wire {guid}')}</content></entry>"
    )
