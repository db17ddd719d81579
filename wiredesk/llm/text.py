"""Tokenization, normalization and Arrow UDF helpers for the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    length,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    size,
    split,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wiredesk.functions.columns import ColumnOrName, null_to_empty
from wiredesk.llm.kernels.arrays import release_memory, batch_slices_by_size

WORD = r"[^\x20\x09-\x0D]+"
MEGABYTE = 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    # Splitting on a single literal character is much faster than on a regex.
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def count_words(text: ColumnOrName) -> Column:
    """Count the words returned by ``split_words``."""
    return size(split_words(text)).cast("long")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # `lower` is many times faster than `translate` and equivalent for ASCII-only text.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def readable(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    A task holds several copies of a batch off-heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * MEGABYTE)


def map_texts(
    kernel: Callable[[pa.Array], object],
    return_type: str,
    text: ColumnOrName,
    slice_bytes: int = 2 * MEGABYTE,
) -> Column:
    """Apply a vectorized kernel that returns one value per text, of DDL type ``return_type``.

    Each call receives up to ``slice_bytes`` of text plus at most one extra row, which bounds the
    kernel's memory use regardless of Spark's batch size.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        slices = batch_slices_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        results = [
            pa.array(kernel(texts[batch_slice]), arrow_type) for batch_slice in slices
        ]
        release_memory()
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # The UDF is deterministic. Marking it nondeterministic stops the optimizer from inlining it
    # into filters on its result, which would evaluate it twice.
    return arrow_udf(apply_kernel, spark_type).asNondeterministic()(readable(text))
