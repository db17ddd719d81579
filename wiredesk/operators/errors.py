"""Build error records for rejected rows and log entries for worker failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    hour,
    lit,
    minute,
    second,
    struct,
    to_date,
    to_json,
    when,
    year,
)

from wiredesk.functions.columns import ColumnOrName, as_column, null
from wiredesk.functions.text import replace_each


def build_error_rows(
    df: DataFrame,
    stage: str,
    reason: ColumnOrName,
    id_columns: Sequence[str],
    text: ColumnOrName | None = None,
) -> DataFrame:
    """Build rows for the error table or the unrouted table.

    ``subject`` is a JSON object of the ``id_columns`` that identify the input record, and ``text``
    is the full offending document or value.
    """
    return df.select(
        lit(stage).alias("stage"),
        as_column(reason).alias("reason"),
        to_json(struct(*id_columns)).alias("subject"),
        (null() if text is None else as_column(text).cast("string")).alias("text"),
    )


def build_log_entries(failures: DataFrame) -> DataFrame:
    """Format each distinct failure as a log message keyed by host and timestamp."""

    def format_field(label: str, column: str) -> Column:
        labelled = concat(lit(f"{label}("), column, lit(");"))
        return when(col(column) != "", labelled).otherwise("")

    message = concat_ws(
        " ",
        lit("Error:"),
        format_field("Tuple", "tuple_text"),
        format_field("Message", "note_text"),
        format_field("Exception", "exception_text"),
    )
    host = coalesce("host_name", lit("unknown"))
    return failures.dropDuplicates(["failure_id"]).select(
        "failure_id",
        concat_ws(":", lit("errors"), host, _format_log_time("failed_at")).alias(
            "error_key"
        ),
        to_date("failed_at").alias("log_date"),
        replace_each(message, [(");", ");\r\n")]).alias("log_text"),
    )


def _format_log_time(timestamp_column: str) -> Column:
    """Format a timestamp like ``Mon Mar 03 09-05-07 UTC 2025``.

    Components are formatted separately, because formatting the whole timestamp would convert it
    through the session time zone and shift times that fall in a daylight saving gap.
    """
    date = to_date(timestamp_column)
    return format_string(
        "%s %02d-%02d-%02d UTC %d",
        date_format(date, "EEE MMM dd"),
        hour(timestamp_column),
        minute(timestamp_column),
        second(timestamp_column),
        year(date),
    )
