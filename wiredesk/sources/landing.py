"""Distributed listing and reading of a landing zone with many small files.

Spark's file sources keep an entry for every file on the driver, and streaming sources also track
every file ever processed. Here the listing is a DataFrame, so the driver holds only the root path.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wiredesk.sources.folders import Folder
from wiredesk.sources.scratch import materialize

# Pickle by value so tasks can run on executors that do not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_FILE_METADATA_SCHEMA = "path string, modificationTime timestamp, length bigint"
_MAX_BATCH_ENTRIES = 10_000
_MAX_BATCH_BYTES = 4 * 1024 * 1024


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class LandingZone:
    """A landing folder at an absolute ``uri`` on a file system supported by Arrow."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> LandingZone | None:
        """Return the landing zone at ``folder``, or None if Arrow cannot open it as a directory."""
        landing = cls(Folder(spark, folder).uri)
        try:
            file_system, root = landing._resolve()
            return (
                landing
                if file_system.get_file_info(root).type == FileType.Directory
                else None
            )
        except (OSError, pa.ArrowException):
            return None

    def files(self, spark: SparkSession, suffix: str) -> DataFrame:
        """List files recursively as a snapshot of ``path``, ``modificationTime`` and ``length``.

        Folders at the same depth are listed in parallel. As in Spark, names are skipped if they
        start with a dot, or start with an underscore and contain no ``=``.
        """

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries, fs_and_root = [], self._resolve()
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                for entry in self._entries(*fs_and_root, path, suffix):
                    entries.append(dict(zip(_LISTING_SCHEMA.names, entry)))
                    if len(entries) == _MAX_BATCH_ENTRIES:
                        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)
                        entries = []
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

        files_by_depth = []
        folders = spark.sql("SELECT ? AS path", [self.uri])
        while True:
            listing = folders.mapInArrow(
                list_folders, f"{_FILE_METADATA_SCHEMA}, is_folder boolean"
            )
            listing = materialize(listing)
            files_by_depth.append(listing.where("NOT is_folder").drop("is_folder"))
            folders = listing.where("is_folder").select("path")
            if folders.isEmpty():
                return reduce(lambda acc, df: acc.unionByName(df), files_by_depth)
            folders = folders.repartition(get_target_parallelism(spark))

    def read(self, files: DataFrame, length_column: str, max_bytes: int) -> DataFrame:
        """Add each file's ``content``. Files over ``max_bytes`` are not opened and get null."""

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = self._resolve()
            for batch in batches:
                entries = zip(
                    batch["path"].to_pylist(), batch[length_column].to_pylist()
                )
                contents, buffered_bytes = [], 0
                for end, (path, length) in enumerate(entries, 1):
                    if length > max_bytes:
                        contents.append(None)
                    else:
                        with file_system.open_input_file(
                            root + path[len(self.uri) :]
                        ) as file:
                            contents.append(file.read())
                        buffered_bytes += length
                    if buffered_bytes >= _MAX_BATCH_BYTES or end == len(batch):
                        rows = batch[end - len(contents) : end]
                        yield rows.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        repartitioned = files.repartition(get_target_parallelism(files.sparkSession))
        return repartitioned.mapInArrow(
            read_files, f"{files.schema.toNullable().toDDL()}, content binary"
        )

    def _entries(
        self, file_system: FileSystem, root: str, folder: str, suffix: str
    ) -> Iterator[tuple]:
        selector = FileSelector(root + folder[len(self.uri) :], allow_not_found=True)
        for entry in file_system.get_file_info(selector):
            name = entry.base_name
            is_folder = entry.type == FileType.Directory
            is_hidden = name[0] == "." or (name[0] == "_" and "=" not in name)
            is_candidate = is_folder or (entry.is_file and name.endswith(suffix))
            if is_candidate and not is_hidden and not name.endswith("._COPYING_"):
                mtime_micros = entry.mtime_ns and entry.mtime_ns // 1_000_000 * 1000
                yield f"{folder}/{name}", mtime_micros, entry.size, is_folder

    def _resolve(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(quote(self.uri, safe=":/@"))
