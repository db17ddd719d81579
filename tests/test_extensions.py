"""Tests for custom feed types, subscriber types and stylesheets, and for file import and export."""

import json
import os
from datetime import datetime

import pytest

from tests import model
from tests.compare import assert_rows, collect_rows
from tests.model.data import normalize_whitespace, value
from tests.tables import (
    make_arrival,
    item,
    make_poll,
    publisher,
    make_subscriber,
    write_table,
    write_tables,
)
from wiredesk import cli
from wiredesk.mappings import FeedType, constant, text
from wiredesk.mappings.built_in import RSS_WITH_LEAD_EXCERPT
from wiredesk.plans.arrivals import Arrivals
from wiredesk.queries import delivery
from wiredesk.sources import exchange
from wiredesk.sources.raw_files import read_poll_files
from wiredesk.sources.tables import InputTables

XSL_ATTRIBUTES = 'xsl:version="1.0" xmlns:xsl="http://www.w3.org/1999/XSL/Transform"'


def test_feed_type_is_validated_on_construction():
    with pytest.raises(ValueError, match="required"):
        FeedType({"title": text("title")})
    with pytest.raises(ValueError, match="unknown"):
        FeedType({"guid": text("id"), "headline": constant("x")})


def test_built_in_feed_type_can_be_overridden(spark, tmp_path):
    story = make_arrival(1, "town", item("g", text="In 2025 " + "x" * 30))
    inputs = InputTables(
        spark,
        write_tables(tmp_path, publishers=[publisher("town")], story_docs=[story]),
    )
    arrivals = Arrivals(inputs, ["excerpt"], feed_types={"RSS": RSS_WITH_LEAD_EXCERPT})
    assert arrivals.readable().first().excerpt == "In 2025 " + "x" * 17


def test_custom_subscriber_type_does_not_affect_wordpress_requests(spark, data):
    outbox_df = delivery.custom_subscriber_type(spark, data.folder)
    wordpress_df = outbox_df.where("kind != 'event'").drop("endpoint", "payload")
    assert_rows(wordpress_df, model.expected("story_delivery", data))

    events = collect_rows(outbox_df.where("sub_key = 'subscribers:hook:town'"))
    assert {event["endpoint"] for event in events} == {"https://hook.example/events"}
    story_keys = sorted(json.loads(event["payload"])["story"] for event in events)
    assert story_keys == ["content:local:", "content:local:007", "content:local:a"]


def test_stream_delivers_multi_phase_feed_type_defined_in_xslt(spark, tmp_path):
    def xsl_field(element, xpath):
        return f'<{element}><xsl:value-of select="{xpath}"/></{element}>'

    links_xml = f"<storyLinks>{xsl_field('storyLink', '//@at')}</storyLinks>"
    images_xml = f"<images><image>{xsl_field('source', '//@picture')}</image></images>"
    for stage, body in {
        "MultiPhase": xsl_field("guid", "//@at")
        + xsl_field("updateTest", "//@mark")
        + links_xml,
        "Story": xsl_field("guid", "//@id"),
        "WordPress": xsl_field("title", "//head")
        + xsl_field("content", "/")
        + images_xml,
    }.items():
        (tmp_path / f"Own_{stage}.xslt").write_text(
            f"<record {XSL_ATTRIBUTES}>{body}</record>"
        )
    base_dir = write_tables(
        tmp_path,
        publishers=[
            publisher("own", feed_type="Own", phase_type="MultiPhase"),
            publisher("town"),
        ],
        subscribers=[make_subscriber("north", "own"), make_subscriber("north", "town")],
        linked_docs=[
            {
                "fetch_id": 1,
                "url": "u",
                "body": '<n id="g" picture="p"><head>H</head></n>',
            }
        ],
    )
    polls = [
        make_poll(1, "own", '<item at="u" mark="1"/>'),
        make_poll(2, "town", item("r", "Plain")),
    ]
    write_table(tmp_path / "landing" / "polls.parquet", "feed_polls", polls)

    options = {
        "input": base_dir,
        "stylesheets": base_dir,
        "landing": f"{base_dir}/landing",
    }
    cli.main(
        [
            "stream",
            f"--output={base_dir}/store",
            *(f"--{k}={v}" for k, v in options.items()),
        ]
    )
    outbox_df = spark.read.parquet(f"{base_dir}/store/outbox").where("kind != 'meta'")
    assert sorted(outbox_df.select("content_key", "kind", "detail").collect()) == [
        ("content:local:g", "media", "p"),
        ("content:local:g", "post", "H"),
        ("content:local:r", "post", "Plain"),
    ]


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (exchange.write_story_xml, exchange.read_story_xml),
        (exchange.write_story_json, exchange.read_story_json),
    ],
)
def test_story_files_round_trip(spark, tmp_path, write, read):
    edge_cases = ["", " ", " a\r\n\tb ", "007", "null", "&amp;<story>]]>\"'\\", "🌧"]
    rows = [
        {
            "arrival_id": index,
            "guid": edge_case,
            "title": edge_case,
            "subjects": [edge_case, "", edge_case][:index],
        }
        for index, edge_case in enumerate(edge_cases)
    ]
    schema = "arrival_id bigint, guid string, title string, subjects array<string>"
    write(spark.createDataFrame(rows, schema), f"{tmp_path}/stories")
    assert_rows(read(spark, f"{tmp_path}/stories"), rows)


def test_raw_feed_file_is_read_as_one_row(spark, tmp_path):
    feed_path = tmp_path / "pub_key=publishers%3Ahttp%3A%2F%2Ftown" / "12.xml"
    feed_path.parent.mkdir()
    feed_path.write_bytes("<rss>\r\né</rss>\n".encode())
    os.utime(feed_path, (86_400, 86_400))
    assert collect_rows(read_poll_files(spark, str(tmp_path))) == [
        {
            "poll_id": 12,
            "pub_key": "publishers:http://town",
            "fetched_at": datetime(1970, 1, 2),
            "body": "<rss>\r\né</rss>\n",
        }
    ]
