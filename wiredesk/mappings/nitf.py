"""Post mapping rules for NITF, the wire story markup, standalone or embedded in an Atom entry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

from wiredesk.functions.columns import null, null_to_empty
from wiredesk.functions.text import normalize_space, substring_before
from wiredesk.functions.xml_reader import Attribute, Each, First, Record
from wiredesk.mappings.feed_types import image
from wiredesk.mappings.rules import Rule, attribute, combine, each, own_text, text

HEADLINE = "body/body.head/hedline/hl1"
ISSUE_DATE = "head/docdata/date.issue"

# Appended to the excerpt when a story's main block contains a secondary headline.
HEADLINES_ONLY = "HEADLINES ONLY"

_PHOTO = Record.of(
    renditions=Each(
        "media-reference[@name='AP Photo']",
        Record.of(source=Attribute("source"), mimetype=Attribute("mime-type")),
    ),
    guid=First("media-metadata[@name='managementId']", Attribute("value")),
    file_name=First("media-metadata[@name='OriginalFileName']", Attribute("value")),
    caption=Each("media-caption/p"),
    credit=First("media-producer"),
)


def post_rules(
    root: str, clean: Callable[[Column], Column], *, photos_have_guids: bool
) -> dict[str, Rule]:
    """Build post rules for the ``nitf`` element at ``root``, applying ``clean`` to each value."""
    main_block = f"{root}/body/body.content/block[@id='Main']"
    paragraphs = each(f"{main_block}/p")
    subheads = each(main_block, First("hl2", default=None))

    def build_content(paragraphs: Column, subheads: Column) -> Column:
        parts = when(_any_not_null(subheads), concat(paragraphs, subheads)).otherwise(
            paragraphs
        )
        return _html_paragraphs(parts, lambda part: clean(null_to_empty(part)))

    def build_excerpt(paragraphs: Column, subheads: Column) -> Column:
        suffix = when(_any_not_null(subheads), HEADLINES_ONLY)
        return concat_ws("", clean(get(paragraphs, 0)), suffix)

    def build_image(media: Column) -> Column:
        rendition = try_element_at(media["renditions"], lit(-1))
        return image(
            source_url=clean(rendition["source"]),
            image_guid=clean(media["guid"]) if photos_have_guids else null(),
            file_name=clean(media["file_name"]),
            title=clean(substring_before(media["file_name"], ".")),
            caption=_html_paragraphs(media["caption"], normalize_space),
            credit=clean(media["credit"]),
            mimetype=clean(rendition["mimetype"]),
        )

    photos = each(f"{root}/body/body.content/media[@media-type='Photo']", _PHOTO)
    return {
        "post_date": attribute(f"{root}/{ISSUE_DATE}", "norm")
        .then(to_iso_date)
        .then(clean),
        "post_title": text(f"{root}/{HEADLINE}").then(clean),
        "byline": own_text(f"{root}/body/body.head/byline").then(clean),
        "distributor": own_text(f"{root}/body/body.head/distributor").then(clean),
        "content": combine(build_content, paragraphs, subheads),
        "excerpt": combine(build_excerpt, paragraphs, subheads),
        "images": photos.then(lambda media: transform(media, build_image)),
    }


def to_iso_date(norm: Column) -> Column:
    """Reformat ``YYYYMMDDThhmmss`` as ISO 8601 UTC by character position, without validation."""
    pattern = r"(?s)\A(.{0,4})(.{0,2})(.{0,2}).?(.{0,2})(.{0,2})(.{0,2}).*"
    return regexp_replace(norm, pattern, "$1-$2-$3T$4:$5:$6+00:00")


def _html_paragraphs(texts: Column, clean: Callable[[Column], Column]) -> Column:
    wrapped = transform(
        texts, lambda value: concat(lit("<p>"), clean(value), lit("</p>"))
    )
    return array_join(wrapped, "")


def _any_not_null(values: Column) -> Column:
    return exists(values, lambda value: value.isNotNull())
