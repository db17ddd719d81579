"""Feed type definitions and single-pass XML mapping based on each row's feed type."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnotnull, md5, struct, when

from wiredesk.functions.columns import ColumnOrName, as_column, null
from wiredesk.functions.xml import read_one_of
from wiredesk.functions.xml_reader import Field, Record
from wiredesk.mappings.rules import Rule

IMAGE_FIELDS = (
    "source_url",
    "image_guid",
    "file_name",
    "title",
    "caption",
    "credit",
    "mimetype",
)

STORY_COLUMNS = ("guid", "title", "update_test", "view_uri", "subjects")
POST_COLUMNS = (
    "post_date",
    "modified",
    "post_title",
    "byline",
    "distributor",
    "content",
    "excerpt",
    "sequence_text",
    "images",
)
ENTRY_COLUMNS = ("guid", "title", "update_test", "subjects", "links")

# Columns are strings unless listed here. A column with no rule defaults to null or an empty array.
_ARRAY_TYPES = {
    "subjects": "array<string>",
    "links": "array<string>",
    "images": f"array<struct<{', '.join(f'{name}: string' for name in IMAGE_FIELDS)}>>",
}


@dataclass(frozen=True)
class FeedType:
    """Mapping rules for one feed format.

    Attributes:
        story: Rules for ``STORY_COLUMNS`` and ``POST_COLUMNS``, applied to a full story.
        entry: Rules for ``ENTRY_COLUMNS``, applied to the summary entries of a multi-phase feed.
            None if the format does not support multi-phase feeds.
        prepare: Preprocesses a document before the given fields are extracted. Returns null on
            failure.
        loads_all_links: Whether an entry's story is built by concatenating all linked documents
            in order, rather than from the first link only.
    """

    story: Mapping[str, Rule]
    entry: Mapping[str, Rule] | None = None
    prepare: Callable[[SparkSession, Column, Collection[Field]], Column] | None = None
    loads_all_links: bool = False

    def __post_init__(self) -> None:
        _validate_rules(self.story, STORY_COLUMNS + POST_COLUMNS, required={"guid"})
        if self.entry is not None:
            _validate_rules(
                self.entry, ENTRY_COLUMNS, required={"guid", "update_test", "links"}
            )

    def with_rules(self, **story_rules: Rule) -> FeedType:
        """Return a copy with the given story rules added or replaced."""
        return replace(self, story={**self.story, **story_rules})


FeedTypes = Mapping[str, FeedType]


def image(**values: Column) -> Column:
    """Build one struct for the ``images`` column. Omitted fields are null."""
    return struct(*(values.get(name, null()).alias(name) for name in IMAGE_FIELDS))


def column_type(column: str) -> str:
    """Return the Spark data type of a story, post or entry column."""
    return _ARRAY_TYPES.get(column, "string")


def multi_phase_types(feed_types: FeedTypes) -> list[str]:
    """Return the names of the feed types that support multi-phase entries."""
    return [name for name, feed_type in feed_types.items() if feed_type.entry]


def map_stories(
    df: DataFrame, xml: ColumnOrName, columns: Sequence[str], feed_types: FeedTypes
) -> DataFrame:
    """Add ``is_mapped`` and the story and post ``columns``, based on each row's ``feed_type``.

    ``is_mapped`` is false if the feed type is unknown or the XML is null or malformed.
    ``columns`` may include ``content_md5``, so versions can be compared without their full text.
    """
    if "content_md5" not in columns:
        return _apply_rules(df, xml, columns, feed_types, attrgetter("story"))
    mapped = _apply_rules(
        df, xml, [*columns, "content"], feed_types, attrgetter("story")
    )
    hashed = mapped.withColumn("content_md5", md5("content"))
    return hashed if "content" in columns else hashed.drop("content")


def map_entries(
    df: DataFrame, xml: ColumnOrName, columns: Sequence[str], feed_types: FeedTypes
) -> DataFrame:
    """Map the entries of multi-phase feeds in the same way as ``map_stories``."""
    multi_phase = {name: feed_types[name] for name in multi_phase_types(feed_types)}
    return _apply_rules(df, xml, columns, multi_phase, attrgetter("entry"))


def _apply_rules(
    df: DataFrame,
    xml: ColumnOrName,
    columns: Sequence[str],
    feed_types: FeedTypes,
    get_rules: Callable[[FeedType], Mapping[str, Rule]],
) -> DataFrame:
    """Parse each document once, extracting only the fields needed for the requested columns."""
    document = xml = as_column(xml)
    plans = []
    for index, (type_name, feed_type) in enumerate(feed_types.items()):
        rules = get_rules(feed_type)
        selected = tuple(
            (name, rules[name]) for name in ("guid", *columns) if name in rules
        )
        plans.append(
            _build_parse_plan(df.sparkSession.sparkContext, index, type_name, selected)
        )
        if feed_type.prepare:
            fields = [field for _, rule in selected for field in rule.fields]
            prepared = feed_type.prepare(df.sparkSession, xml, fields)
            document = when(col("feed_type") == type_name, prepared).otherwise(document)

    mapped_columns = {}
    for name in columns:
        exprs_by_type = [plan.values[name] for plan in plans if name in plan.values]
        mapped_columns[name] = coalesce(*exprs_by_type, _default_value(name))
    record_index = coalesce(*(plan.choice for plan in plans), null("int"))
    records = [plan.record for plan in plans]
    raw = read_one_of(document, records, record_index) if records else null()
    return (
        df.withColumn("_raw", raw)
        .withColumns({"is_mapped": isnotnull("_raw"), **mapped_columns})
        .drop("_raw")
    )


class _ParsePlan(NamedTuple):
    """A feed type's XML fields and column expressions, which are null for other feed types."""

    record: Record
    choice: Column
    values: Mapping[str, Column]


@lru_cache(maxsize=256)
def _build_parse_plan(
    _application: SparkContext,
    index: int,
    type_name: str,
    rules: tuple[tuple[str, Rule], ...],
) -> _ParsePlan:
    """Build a parse plan, cached per Spark application to avoid rebuilding it every micro-batch."""
    fields = dict.fromkeys(field for _, rule in rules for field in rule.fields)
    aliases = {field: f"f{i}" for i, field in enumerate(fields)}
    raw = {field: col(f"_raw.{index}.{alias}") for field, alias in aliases.items()}
    matches_type = col("feed_type") == type_name
    return _ParsePlan(
        Record(tuple((alias, field) for field, alias in aliases.items())),
        when(matches_type, index),
        {
            column: when(matches_type, rule.build(raw))
            for column, rule in dict(rules).items()
        },
    )


def _default_value(column: str) -> Column:
    return array().cast(_ARRAY_TYPES[column]) if column in _ARRAY_TYPES else null()


def _validate_rules(
    rules: Mapping[str, Rule], allowed: Collection[str], required: set[str]
) -> None:
    if unknown := rules.keys() - set(allowed):
        raise ValueError(f"rules for unknown columns: {sorted(unknown)}")
    if missing := required - rules.keys():
        raise ValueError(f"rules are required for: {sorted(missing)}")
