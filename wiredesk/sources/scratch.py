"""Intermediate tables in the cluster's shared checkpoint folder.

Expensive results that are reused are materialized as Parquet. Unlike cached DataFrames, they
survive executor loss, support column pruning in downstream reads, and give the optimizer file size
statistics for choosing a join strategy.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wiredesk.sources.broadcasts import adaptive_broadcasts
from wiredesk.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wiredesk-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/wiredesk/{prefix}-{uuid4().hex}"


class ScratchFolder(Folder):
    """A uniquely named temporary folder. This package never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, make_scratch_path(spark, "scratch"))
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def delete(self) -> None:
        """Delete the folder now instead of on application exit."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


_active_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within this context on exit.

    Jobs wrap each batch in a scope so that tables do not accumulate in long-running applications.
    """
    folder = ScratchFolder(spark)
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.delete()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a temporary Parquet table and return a DataFrame that reads it.

    The table is kept until the enclosing ``scratch_scope`` exits, or until application exit if
    there is no active scope.
    """
    spark = df.sparkSession
    table_folder = (_active_scope.get() or ScratchFolder(spark)) / uuid4().hex
    with adaptive_broadcasts(spark):
        df.write.parquet(table_folder.path)
    return spark.read.schema(df.schema).parquet(table_folder.path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently in the current scratch scope and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # Wrap each step separately so each thread gets its own copy of Spark's local properties.
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
