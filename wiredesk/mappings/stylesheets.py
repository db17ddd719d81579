"""Story mapping with user-supplied XSLT stylesheets instead of mapping rules.

A directory contains one stylesheet per feed type and stage, named ``<feed type>_<stage>.xslt``.
Each outputs a record: a root element of any name with the children below (null if missing).

``Story``       guid, title, updateTest, viewURI, subjects/subject
``WordPress``   date, title, content, excerpt, sequence, and images/image with source, guid, name,
                title, caption, credit and mime-type
``MultiPhase``  guid, title, updateTest, subjects/subject, storyLinks/storyLink
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_replace,
    when,
)

from wiredesk.functions.columns import null_to_empty
from wiredesk.functions.xml_reader import Each, First, Record
from wiredesk.functions.xslt import apply_stylesheet, declare_prefixes
from wiredesk.mappings.feed_types import FeedType, map_stories
from wiredesk.mappings.rules import Rule, each, text

STORY = "Story"
POST = "WordPress"
ENTRY = "MultiPhase"

# Stylesheet name that `transform_stories` falls back to for feed types without their own.
FALLBACK = "Default"

# XSLT source, keyed by feed type and then by stage.
Stylesheets = Mapping[str, Mapping[str, str]]


def _optional(path: str) -> First:
    return First(path, default=None)


_IMAGE = Record.of(
    source_url=_optional("source"),
    image_guid=_optional("guid"),
    file_name=_optional("name"),
    title=_optional("title"),
    caption=_optional("caption"),
    credit=_optional("credit"),
    mimetype=_optional("mime-type"),
)

# These rules apply to the combined document produced by `_bundle_records`.
_STORY_RULES = {
    "guid": Rule.of(_optional(f"{STORY}/*/guid")),
    "title": Rule.of(_optional(f"{STORY}/*/title")),
    "update_test": Rule.of(_optional(f"{STORY}/*/updateTest")),
    "view_uri": Rule.of(_optional(f"{STORY}/*/viewURI")),
    "subjects": each(f"{STORY}/*/subjects/subject"),
    "post_date": Rule.of(_optional(f"{POST}/*/date")),
    "post_title": Rule.of(_optional(f"{POST}/*/title")),
    "content": Rule.of(_optional(f"{POST}/*/content")),
    "excerpt": Rule.of(_optional(f"{POST}/*/excerpt")),
    "sequence_text": Rule.of(_optional(f"{POST}/*/sequence")),
    "images": each(f"{POST}/*/images/image", _IMAGE),
}
_ENTRY_RULES = {
    "guid": Rule.of(_optional(f"{ENTRY}/*/guid")),
    "title": Rule.of(_optional(f"{ENTRY}/*/title")),
    "update_test": text(f"{ENTRY}/*/updateTest"),
    "subjects": each(f"{ENTRY}/*/subjects/subject"),
    "links": each(f"{ENTRY}/*/storyLinks/storyLink"),
}


def load_stylesheets(directory: str | Path) -> Stylesheets:
    """Load the stylesheets from a local directory."""
    stylesheets: dict[str, dict[str, str]] = {}
    for path in sorted(Path(directory).iterdir()):
        feed_type, _, stage = path.stem.rpartition("_")
        if path.suffix == ".xslt" and stage in (STORY, POST, ENTRY):
            stylesheets.setdefault(feed_type, {})[stage] = path.read_text("utf-8-sig")
    return stylesheets


def stylesheet_types(stylesheets: Stylesheets) -> dict[str, FeedType]:
    """Build a feed type, usable in any job, for each stylesheet set with a ``STORY`` stage.

    A story is treated as malformed if a stylesheet fails; ``transform_stories`` reports the error.
    """
    return {
        name: _build_feed_type(stages)
        for name, stages in stylesheets.items()
        if STORY in stages
    }


def transform_stories(df: DataFrame, stylesheets: Stylesheets) -> DataFrame:
    """Add story and post columns to a DataFrame with ``feed_type`` and ``story_text``.

    ``status`` is ``ok``, ``no_stylesheet`` if neither stage has a stylesheet for the feed type,
    or ``failed``, in which case ``error`` contains the reason.
    """

    def transform_stage(stage: str) -> Column:
        xslts = {
            name: stages[stage]
            for name, stages in stylesheets.items()
            if stage in stages
        }
        by_type = [when(col("feed_type") == name, xslt) for name, xslt in xslts.items()]
        fallback = when(isnotnull("feed_type"), lit(xslts.get(FALLBACK)).cast("string"))
        return apply_stylesheet(
            df.sparkSession, coalesce(*by_type, fallback), "_document"
        )

    has_stylesheet = isnotnull("_story") | isnotnull("_post")
    error = coalesce("_story.error", "_post.error")
    status = (
        when(~has_stylesheet, "no_stylesheet")
        .when(error.isNull(), "ok")
        .otherwise("failed")
    )
    results = (
        df.withColumn("_document", declare_prefixes(null_to_empty("story_text")))
        .withColumns({"_story": transform_stage(STORY), "_post": transform_stage(POST)})
        .withColumns({"status": status, "error": error})
        .withColumns({"_own_type": col("feed_type"), "feed_type": lit("bundle")})
    )
    bundle = _bundle_records(
        {STORY: null_to_empty("_story.output"), POST: null_to_empty("_post.output")}
    )
    mapped = map_stories(
        results, bundle, list(_STORY_RULES), {"bundle": FeedType(_STORY_RULES)}
    )
    is_malformed = ~col("is_mapped")
    return mapped.withColumns(
        {
            "feed_type": col("_own_type"),
            "status": when(is_malformed, "failed").otherwise(col("status")),
            "error": coalesce("error", when(is_malformed, "the output is not XML")),
        }
    ).drop("_document", "_story", "_post", "_own_type", "is_mapped")


def _build_feed_type(stages: Mapping[str, str]) -> FeedType:
    def prepare(
        spark: SparkSession, xml: Column, fields: Collection[First | Each]
    ) -> Column:
        # Both stylesheets must succeed for a story to parse, regardless of the requested fields.
        is_entry = any(field.path.startswith(ENTRY) for field in fields)
        document = declare_prefixes(xml)
        return _bundle_records(
            {
                stage: apply_stylesheet(spark, lit(xslt), document)["output"]
                for stage, xslt in stages.items()
                if (stage == ENTRY) == is_entry
            }
        )

    return FeedType(_STORY_RULES, _ENTRY_RULES if ENTRY in stages else None, prepare)


def _bundle_records(records: Mapping[str, Column]) -> Column:
    """Combine records into one XML document, wrapping each in an element named after its stage."""
    fragments = []
    for stage, record in records.items():
        without_declaration = regexp_replace(record, r"\A<\?xml[^>]*>", "")
        fragments += [lit(f"<{stage}>"), without_declaration, lit(f"</{stage}>")]
    return concat(lit("<records>"), *fragments, lit("</records>"))
