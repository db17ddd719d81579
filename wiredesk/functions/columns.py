"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return col(value) if isinstance(value, str) else value


def null(data_type: str = "string") -> Column:
    """A typed null."""
    return lit(None).cast(data_type)


def null_to_empty(text: ColumnOrName) -> Column:
    """The text, with ``''`` in place of null."""
    return coalesce(text, lit(""))


def to_utc_ntz(moment: datetime | None) -> Column:
    """A time as the tables hold it: in UTC and without a zone, whatever the session's may be."""
    if moment and moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The exact seconds between two zoneless timestamps, whatever the session's time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with a costly ``value`` computed once however often ``use`` mentions it."""
    return transform(array(value), use)[0]


def cache_expression(build: Callable[..., Column]) -> Callable[..., Column]:
    """Keep a large expression over named columns for the next batch of the application.

    Each of its nodes costs several calls into the JVM. One over a ``Column`` is built anew.
    """

    @lru_cache(maxsize=64)
    def remembered(_application: SparkContext, *names: str) -> Column:
        return build(*names)

    @wraps(build)
    def expression(*arguments: ColumnOrName) -> Column:
        if all(isinstance(argument, str) for argument in arguments):
            return remembered(SparkContext.getOrCreate(), *arguments)
        return build(*arguments)

    return expression
