"""Raw files must produce the same rows whether they are read whole or split across tasks."""

import os
import re
from itertools import pairwise
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests import model
from tests.compare import assert_rows
from tests.tables import (
    entry,
    item,
    make_poll,
    publisher,
    make_subscriber,
    make_wire_publisher,
    wire_story_xml,
    write_tables,
)
from wiredesk.functions import xml_parts
from wiredesk.functions.xml_reader import root_name
from wiredesk.plans.downloads import build_download_report, ingest_downloads
from wiredesk.sources.raw_files import (
    list_empty_files,
    read_all_downloads,
    read_nonempty_downloads,
    read_markup,
)
from wiredesk.sources.store import TableStore
from wiredesk.sources.tables import InputTables

LEAF_NODES = [
    "text",
    " ",
    "&amp;",
    "<e/>",
    "<!--<a>-<b>-->",
    "<![CDATA[</a><!--]]>",
    "<?p <a><?>",
]
MALFORMED_FRAGMENTS = [
    "",
    "",
    "<",
    "</a>",
    "<a>",
    "<!--",
    "-->",
    "]]>",
    "&",
    "<?xml version='1.0'?>",
    "<e/>",
]

EDGE_CASE_BODIES = [
    "",
    "\r\n",
    "no markup",
    "\N{BOM}<rss><item>marked</item></rss>",
    "\N{BOM}\N{BOM}<rss><item>marked twice</item></rss>",
    "\n<?xml version='1.0'?><!--<item>--><rss><\nitem a='>'>é🌧</it\r\nem></rss><!--<-->\n",
    "<rss><item>one too many</item></rss><",
    "<rss><item>cut</item></rss",
    "<rss><item/></rss><rss><item/></rss>",
    "<rss><a><item><b>crossed</item></b></a></rss>",
    "<item><item>the root</item><![CDATA[</item><item>]]></item>",
    "<rss xmlns:n='urn:n'>"
    + "<item>plain</item>" * 9
    + "<n:item><n:item/></n:item></rss>",
    "<rss><title>no items</title></rss>",
]


def write_raw_polls(directory, polls):
    for row in polls:
        if row["body"] is not None:
            path = (
                directory
                / f"pub_key={quote(row['pub_key'], safe='')}"
                / f"{row['poll_id']}.xml"
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(row["body"].encode())
            os.utime(path, (1_000_000 + row["poll_id"],) * 2)
    return str(directory)


def elements(children):
    tag_names = st.sampled_from(["a", "x:b"])
    return st.builds(
        "<{0} c='/>'>{1}</{0} >".format, tag_names, st.lists(children).map("".join)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    elements(st.recursive(st.sampled_from(LEAF_NODES), elements, max_leaves=12)),
    st.data(),
)
def test_document_is_well_formed_iff_all_wrapped_parts_are_well_formed(root, data):
    text = f"<!--<a>--><?p?>{root}<!--</a>--> "
    insert_pos = data.draw(st.integers(0, len(text)))
    document = (
        text[:insert_pos]
        + data.draw(st.sampled_from(MALFORMED_FRAGMENTS))
        + text[insert_pos:]
    ).encode()
    split_offsets = data.draw(
        st.sets(
            st.sampled_from([match.start() for match in re.finditer(b"<", document)])
        )
    )
    parts = [
        document[start:end]
        for start, end in pairwise(sorted({0, *split_offsets, len(document)}))
    ]
    outlines = [[o and o._asdict() for o in xml_parts.outlines(part)] for part in parts]
    wrapped_parts = [
        part.join(wrapper)
        for part, wrapper in zip(parts, xml_parts.iter_part_wrappers(outlines))
    ]
    assert (
        len(wrapped_parts) == len(parts) and all(map(root_name, wrapped_parts))
    ) == bool(root_name(document))


@pytest.mark.parametrize(
    ("source", "range_bytes", "tags"), [("awkward", 16, 2), ("sample", 9000, 40)]
)
def test_split_reads_match_whole_file_reads(
    spark, data, configure, monkeypatch, tmp_path, source, range_bytes, tags
):
    if source == "awkward":
        overrides = {"item_namespace": "urn:n", "re_sort_order": "reverse"}
        polls = [
            make_poll(poll_id, "a+b c", body=body)
            for poll_id, body in enumerate(EDGE_CASE_BODIES)
        ]
        publishers = [publisher("a+b c", **overrides)]
        data = model.Data(
            write_tables(tmp_path, publishers=publishers, feed_polls=polls)
        )
    landing_dir = write_raw_polls(tmp_path / "raw", data.feed_polls)
    store = TableStore(spark, f"{tmp_path}/store")
    files_df = read_nonempty_downloads(spark.read, landing_dir, whole_bytes=0)
    files_df = files_df.unionByName(
        list_empty_files(spark, landing_dir), allowMissingColumns=True
    )

    def read_with_small_splits(_, paths):
        """Lower maxPartitionBytes for this scan only, as it would also split every table read."""
        configure({"spark.sql.files.maxPartitionBytes": range_bytes})
        read_markup(spark, paths).coalesce(4).write.parquet(f"{tmp_path}/pieces")
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        return spark.read.parquet(f"{tmp_path}/pieces")

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": tags})
    monkeypatch.setattr("wiredesk.operators.dumps.read_markup", read_with_small_splits)
    ingest_downloads(InputTables(spark, data.folder), store, files_df)
    assert_rows(
        build_download_report(store), model.expected("raw_download_ingest", data)
    )


def test_large_file_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    write_raw_polls(tmp_path, [make_poll(1, "town", *map(item, range(1000)))])
    fragments_df = read_markup(spark, [str(path) for path in tmp_path.glob("*/1.xml")])
    assert fragments_df.select(spark_partition_id()).distinct().count() >= 8


def test_small_files_are_packed_into_one_partition_per_core(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.shuffle.partitions": 1}
    )
    num_cores = spark.sparkContext.defaultParallelism
    polls = [
        make_poll(poll_id, "town", item(poll_id)) for poll_id in range(10 * num_cores)
    ]
    files_df = read_all_downloads(spark, write_raw_polls(tmp_path, polls))
    assert_rows(files_df.select("poll_id", "body"), polls)
    assert files_df.select(spark_partition_id()).distinct().count() == num_cores


@pytest.fixture
def growing_feeds(tmp_path):
    """Return two feeds where polls 2-5 exceed 400 bytes and poll 2 has the same items as poll 1."""
    padding = f"<!--{' ' * 400}-->"
    input_dir = write_tables(
        tmp_path,
        publishers=[
            publisher("town", re_sort_order="reverse"),
            make_wire_publisher("wire"),
        ],
        subscribers=[
            make_subscriber("north", "town"),
            make_subscriber("south", "wire"),
        ],
        feed_polls=[
            make_poll(1, "town", item("a"), item("b")),
            make_poll(2, "town", item("a"), padding, item("b")),
            make_poll(3, "town", item("a", text="Edited"), *map(item, range(30))),
            make_poll(
                4,
                "wire",
                entry("x", "t", "u1"),
                padding,
                entry("y", "t", "never loaded"),
            ),
            make_poll(5, "town", item("in a broken dump"), padding, "<cut"),
            make_poll(6, "town", item("c"), item(7)),
            make_poll(7, "town", body=""),
        ],
        linked_docs=[{"fetch_id": 1, "url": "u1", "body": wire_story_xml("urn:x", 1)}],
    )
    return model.Data(input_dir)
