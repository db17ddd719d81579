"""Read polls from a downloader that saves each feed document as a separate file.

Files are named ``pub_key=<percent-encoded key>/<poll_id>.xml``, at any depth under the landing
folder, and must be published by an atomic rename. A key too long for one folder name may be split
across nested folders. A non-numeric file name fails the read, as the poll could not be ordered.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_extract,
    replace,
    substring_index,
    timestamp_add,
    try_url_decode,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from wiredesk.functions.columns import ColumnOrName
from wiredesk.sources.landing import LandingZone, get_target_parallelism
from wiredesk.sources.scratch import materialize

# Larger files are split and read by multiple tasks.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024


def read_poll_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in full as a ``feed_polls`` row.

    ``fetched_at`` is the file's modification time in UTC, or null for an empty file.
    """
    files = _scan(spark.read, folder).select(*_file_metadata_columns(), _body())
    polls = files.unionByName(list_empty_files(spark, folder), allowMissingColumns=True)
    return polls.select("poll_id", "pub_key", "fetched_at", "body")


def read_all_downloads(
    spark: SparkSession, folder: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all files, including empty ones, in the same format as ``read_nonempty_downloads``."""
    if landing := LandingZone.at(spark, folder):
        return load_download_bodies(
            landing, list_downloads(spark, landing), whole_bytes
        )
    files = read_nonempty_downloads(spark.read, folder, whole_bytes)
    return files.unionByName(list_empty_files(spark, folder), allowMissingColumns=True)


def list_downloads(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Return the rows of ``read_all_downloads`` without ``body``. No files are opened."""
    listing = landing.files(spark, ".xml").select(*_file_metadata_columns())
    return materialize(
        listing.withColumn("fetched_at", expr("if(size > 0, fetched_at, NULL)"))
    )


def load_download_bodies(
    landing: LandingZone, listing: DataFrame, whole_bytes: int
) -> DataFrame:
    """Add ``body`` to ``list_downloads`` rows. It is null for files larger than ``whole_bytes``."""
    return landing.read(listing, "size", whole_bytes).select(*listing.columns, _body())


def read_nonempty_downloads(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read non-empty files as ``feed_polls`` rows with additional ``path`` and ``size`` columns.

    Files larger than ``whole_bytes`` are not opened and have a null ``body``.
    """
    files = _scan(reader, folder)
    is_small = col("length") <= whole_bytes
    loaded = _coalesce_partitions(
        files.where(is_small).select(*_file_metadata_columns(), _body())
    )
    oversized = _coalesce_partitions(
        files.where(~is_small).select(*_file_metadata_columns())
    )
    return loaded.unionByName(oversized, allowMissingColumns=True)


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-byte files, which Spark lists but produces no rows for. No files are opened."""
    files = _scan(spark.read, folder)
    uris = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string")
    listing = uris.select(_url_decode("uri").alias("path")).select(
        _parse_poll_id(), _parse_pub_key()
    )
    empty = listing.join(
        _coalesce_partitions(files.select(_parse_poll_id())), "poll_id", "left_anti"
    )
    return empty.withColumns({"size": lit(0).cast("long"), "body": lit("")})


def read_markup(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files of any size, splitting on ``<`` to produce one binary ``piece`` per row.

    Spark divides each file into input splits. Each begins at byte offset ``start`` and is read in
    order by a single task. The reader drops any byte order mark and an empty trailing piece.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    fragments = spark.read.text(escaped_paths, lineSep="<").select(
        substring_index("_metadata.file_name", ".", 1).cast("long").alias("poll_id"),
        col("_metadata.file_block_start").alias("start"),
        col("value").cast("binary").alias("piece"),
    )
    return _coalesce_partitions(fragments)


def _scan(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    recursive_reader = reader.options(pathGlobFilter="*.xml", recursiveFileLookup=True)
    return recursive_reader.load(folder, "binaryFile", schema)


def _coalesce_partitions(files: DataFrame) -> DataFrame:
    """Cap the partition count at the target parallelism without a shuffle.

    Spark counts each file as at least 4 MB. Feeds of a few kilobytes would otherwise get one task
    per handful of files, and every downstream table would get a small file per task.
    """
    return files.coalesce(get_target_parallelism(files.sparkSession))


def _file_metadata_columns() -> list[Column]:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    fetched_at = timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch)
    path_and_size = col("path"), col("length").alias("size")
    return [
        _parse_poll_id(),
        _parse_pub_key(),
        fetched_at.alias("fetched_at"),
        *path_and_size,
    ]


def _parse_poll_id() -> Column:
    poll_id = regexp_extract("path", r"/(-?[0-9]+)\.xml\z", 1).try_cast("long")
    invalid_name_error = raise_error(concat(lit("no poll id in "), "path"))
    return coalesce(poll_id, invalid_name_error).alias("poll_id")


def _parse_pub_key() -> Column:
    encoded_key = regexp_extract("path", r"(?s).*/pub_key=(.*)/", 1)
    return _url_decode(replace(encoded_key, lit("/"))).alias("pub_key")


def _body() -> Column:
    return col("content").cast("string").alias("body")


def _url_decode(text: ColumnOrName) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
