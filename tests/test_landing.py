"""Test that listing and reading landed files on executors matches Spark's built-in reader."""

import pytest
from pyspark.sql.functions import col, when
from tests.tables import item, make_poll, publisher
from tests.test_downloads import write_raw_polls
from wiredesk.sources import raw_files


def forbid_listing_on_the_driver(monkeypatch):
    monkeypatch.setattr(
        raw_files, "_scan", lambda *_: pytest.fail("Spark's driver lists files")
    )


def test_distributed_file_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    root = tmp_path / "100% é"
    write_raw_polls(
        root / "a" / "b",
        [make_poll(1, "a+b c", item("a")), make_poll(2, "town", body="")],
    )
    write_raw_polls(root, [make_poll(3, "town", *map(item, range(50)))])
    for poll_id, hidden_dir in enumerate(["_temporary", ".partial"], 4):
        write_raw_polls(root / hidden_dir, [make_poll(poll_id, "town", item("c"))])
    (root / "notes.txt").write_text("no feed")
    nonempty_files_df = raw_files.read_nonempty_downloads(spark.read, str(root), 1000)
    empty_files_df = raw_files.list_empty_files(spark, str(root))
    expected = sorted(
        nonempty_files_df.unionByName(
            empty_files_df, allowMissingColumns=True
        ).collect()
    )

    forbid_listing_on_the_driver(monkeypatch)
    result_df = raw_files.read_all_downloads(spark, str(root), 1000)
    result_df = result_df.withColumn("path", when(col("size") > 0, col("path")))
    assert sorted(result_df.collect()) == expected
    assert [row.poll_id for row in expected] == [1, 2, 3]
