"""Key-field state store in which jobs persist digests, markers and deliveries.

Each row sets one field of one key, or deletes it if ``field_value`` is null. ``written_by`` and
``write_id`` identify the source log and row of the write. The latest version of a field wins.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wiredesk.functions import keys
from wiredesk.functions.columns import ColumnOrName, as_column, null_to_empty
from wiredesk.functions.text import to_int
from wiredesk.operators.gates import content_status
from wiredesk.operators.joins import last_per_key, lookup_join, filter_by_keys
from wiredesk.sources.store import KEY_SPACE_COLUMN

FIELD_KEY = ("state_key", "field_name")
STATE_COLUMNS = (*FIELD_KEY, "field_value", "written_by", "write_id")

# The persisted state has a partition for each of these key spaces, and one for all other keys.
_KEY_SPACES = ("feeds", "content", "delivered")

# Key prefix for each key column. Filtering on the prefix lets a scan skip unrelated keys.
_KEY_PREFIXES = {
    "feed_key": "feeds:",
    "entry_key": "content:",
    "content_key": "content:",
    "delivered_key": "delivered:",
    "category_key": "delivered:",
    "image_key": "delivered:",
}


@dataclass(frozen=True)
class State:
    """Versioned state fields. For each field, the highest value in the ``version`` column wins.

    Readers filter the versions first, so only the keys and fields they need are shuffled. State
    that is bucketed by key (``buckets``) is filtered and resolved without a shuffle.
    """

    versions: DataFrame
    version: str
    buckets: int | None = None

    @classmethod
    def from_journal(cls, writes: DataFrame) -> State:
        """Build the state from a journal of ``set`` and ``del`` rows. Setting null is a no-op."""
        is_set = (col("op") == "set") & isnotnull("field_value")
        versions = writes.where(is_set | (col("op") == "del")).select(
            *FIELD_KEY,
            when(is_set, col("field_value")).alias("field_value"),
            lit("state_writes").alias("written_by"),
            "write_id",
        )
        return cls(versions, "write_id")

    def where(self, condition: Column) -> State:
        """Filter the versions by a condition."""
        return replace(self, versions=self.versions.where(condition))

    def under(self, prefix: str) -> State:
        """Filter to keys that start with ``prefix``, pruning the partitions of other key spaces."""
        predicate = col("state_key").startswith(prefix)
        key_space, separator, _ = prefix.partition(":")
        if (
            separator
            and key_space in _KEY_SPACES
            and KEY_SPACE_COLUMN in self.versions.columns
        ):
            predicate &= col(KEY_SPACE_COLUMN) == key_space
        return self.where(predicate)

    def delivery_records(self) -> State:
        """Filter to delivered story keys, excluding their category and image keys."""
        return self.under("delivered:").where(
            keys.delivery_key_kind("state_key") == "record"
        )

    def for_keys(self, rows: DataFrame, key: str) -> State:
        """Filter to the keys in column ``key`` of ``rows``. A small state may retain other keys."""
        versions = filter_by_keys(
            self.versions, "state_key", rows.select(key), self.buckets
        )
        return replace(self, versions=versions)

    def fields(self) -> DataFrame:
        """Return the latest version of each field, excluding deleted fields."""
        latest = last_per_key(self.versions, FIELD_KEY, [self.version])
        return latest.where(isnotnull("field_value")).select(*STATE_COLUMNS)

    def records(self, key: str, **columns: str) -> DataFrame:
        """Pivot fields, given as ``column="field name"``, to one row per key that has any of them.

        The state key is returned in column ``key``. Missing or deleted fields are null.
        """
        name = col("field_name")
        version = col(self.version)
        aggregations = [
            max_by("field_value", when(name == field, version)).alias(column)
            for column, field in columns.items()
        ]
        return (
            self.versions.where(name.isin(*columns.values()))
            .groupBy(col("state_key").alias(key))
            .agg(*aggregations)
            .dropna(how="all", subset=list(columns))
        )

    def all_records(self, *fields: str) -> DataFrame:
        """Pivot ``fields`` to one row per ``state_key``, including keys with only other fields."""
        name = col("field_name")
        value = col("field_value")
        aggregations = [
            F.max(when(name == field, value)).alias(field) for field in fields
        ]
        return self.fields().groupBy("state_key").agg(*aggregations)


def key_space_partition() -> Column:
    """Return the partition value for ``state_key``."""
    key_space = keys.key_space("state_key")
    return when(key_space.isin(*_KEY_SPACES), key_space).otherwise("other")


def get_stored_records(
    state: State | None, rows: DataFrame, key: str, **columns: str
) -> DataFrame | None:
    """Return ``State.records`` for at least the keys in column ``key``, or None without a state."""
    if state is None:
        return None
    return (
        state.under(_KEY_PREFIXES.get(key, ""))
        .for_keys(rows, key)
        .records(key, **columns)
    )


def build_field_writes(
    rows: DataFrame,
    key: ColumnOrName,
    fields: Mapping[str, ColumnOrName],
    *,
    log: str,
    write_id: str,
    more: Column | None = None,
) -> DataFrame:
    """Build state rows that set ``fields`` of ``key`` for each row, skipping writes with a null.

    Args:
        log: the source table of the writes; column ``write_id`` holds the source row id.
        more: an array of additional (name, value) structs, for dynamically named fields.
    """
    entry_schema = "struct<field_name: string, field_value: string>"
    entries = array(
        *(struct(lit(name), value).cast(entry_schema) for name, value in fields.items())
    )
    if more is not None:
        entries = concat(entries, more.cast(f"array<{entry_schema}>"))
    return rows.select(
        as_column(key).alias("state_key"),
        inline(entries),
        lit(log).alias("written_by"),
        col(write_id).cast("long").alias("write_id"),
    ).dropna(subset=[*FIELD_KEY, "field_value"])


def filter_unapplied_writes(
    writes: DataFrame, state: State | None, log: str
) -> DataFrame:
    """Return a log's latest write per field, unless it or a later one has already been applied.

    This makes applying a log idempotent and order-independent. Deletions are kept as tombstones,
    so that a late-arriving older write cannot restore a deleted field.
    """
    if state is None:
        return last_per_key(writes, FIELD_KEY, ["write_id"])
    applied = (
        state.where(col("written_by") == log).for_keys(writes, "state_key").versions
    )
    candidates = writes.withColumn("is_applied", lit(False)).unionByName(
        applied.select(*STATE_COLUMNS, lit(True).alias("is_applied"))
    )
    latest = last_per_key(candidates, FIELD_KEY, ["write_id", "is_applied"])
    return latest.where(~col("is_applied")).select(*STATE_COLUMNS)


def compare_with_state(stories: DataFrame, state: State) -> DataFrame:
    """Classify each story against its stored digest only, and add its stored fields."""
    stored = (
        state.under("content:")
        .records(
            "content_key",
            old_md5="md5",
            stored_title="title",
            stored_view_uri="viewuri",
        )
        .where(isnotnull("old_md5"))
    )
    return lookup_join(stories, stored, ["content_key"]).withColumns(
        {
            "status": content_status("story_md5", "old_md5"),
            "old_md5": null_to_empty("old_md5"),
        }
    )


def build_delivered_records(state: State) -> DataFrame:
    """Build one typed row per delivered story, with its category and image ids."""
    key_kind = col("part")
    name = col("field_name")
    value = col("field_value")

    def get_record_field(field: str) -> Column:
        return F.max(when((key_kind == "record") & (name == field), value))

    def collect_child_ids(kind: str) -> Column:
        return sort_array(collect_list(when(key_kind == kind, value)))

    is_needed = (name == "id") | (keys.delivery_key_kind("state_key") == "record")
    return (
        state.under("delivered:")
        .where(is_needed)
        .fields()
        .withColumn("part", keys.delivery_key_kind("state_key"))
        .groupBy(keys.parent_delivery_key("state_key").alias("delivered_key"))
        .agg(
            get_record_field("id").alias("post_id"),
            get_record_field("location").alias("post_location"),
            get_record_field("title").alias("title"),
            get_record_field("md5").alias("content_md5"),
            to_int(get_record_field("sequence")).alias("sequence_no"),
            collect_child_ids("category").alias("category_ids"),
            collect_child_ids("image").alias("image_ids"),
            bool_or(key_kind == "record").alias("has_record"),
        )
        .where("has_record")
        .drop("has_record")
    )
