"""The five built-in feed types."""

from __future__ import annotations

from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import concat, substring, transform, translate

from wiredesk.functions.text import normalize_space, substring_after, substring_before
from wiredesk.functions.xml_reader import Attribute, First, Record
from wiredesk.mappings import nitf
from wiredesk.mappings.feed_types import FeedType, FeedTypes, image
from wiredesk.mappings.rules import Rule, attribute, combine, constant, each, text

# Prefix before the story guid in a wire entry's id.
WIRE_ID_PREFIX = "urn:publicid:wire.example:"

# Characters stripped from a headline when building a guid.
HEADLINE_PUNCTUATION = " !\"#$%&'()*,-./:;<=>@[\\]^{}"

# RSS excerpts end before this marker. `RSS_WITH_LEAD_EXCERPT` truncates to a fixed length instead.
RSS_EXCERPT_MARKER = "25"
RSS_EXCERPT_LENGTH = 25

_WIRE_SUBJECTS = each(
    "ContentMetadata/SubjectClassification[@Authority='AP Subject']", Attribute("Value")
)


def _normalized_text(path: str) -> Rule:
    return text(path).then(normalize_space)


def _wire_entry_rules(guid: Rule) -> dict[str, Rule]:
    return {
        "guid": guid,
        "title": text("content"),
        "update_test": text("updated"),
        "subjects": _WIRE_SUBJECTS,
        "links": each("link[@rel='enclosure']", Attribute("href")),
    }


def _headline_guid(issue_date: Column, headline: Column) -> Column:
    return concat(issue_date, translate(headline, HEADLINE_PUNCTUATION, ""))


def _archive_image(raw: Column) -> Column:
    asset = normalize_space(raw["asset"])
    return image(
        source_url=normalize_space(raw["path"]),
        image_guid=asset,
        file_name=asset,
        title=asset,
        caption=normalize_space(raw["caption"]),
    )


def wire_feed(id_prefix: str = WIRE_ID_PREFIX) -> FeedType:
    """Build a wire feed type for ``id_prefix``: NITF stories in Atom with management metadata."""
    sequence_number = _normalized_text("NewsManagement/ManagementSequenceNumber")
    return FeedType(
        story={
            "guid": _normalized_text("NewsManagement/ManagementId"),
            "title": text(f"content/nitf/{nitf.HEADLINE}"),
            "update_test": sequence_number,
            "view_uri": attribute("link[@title='AP Article']", "href"),
            "subjects": _WIRE_SUBJECTS,
            "sequence_text": sequence_number,
            **nitf.post_rules("content/nitf", normalize_space, photos_have_guids=True),
        },
        entry=_wire_entry_rules(
            text("id").then(lambda entry_id: substring_after(entry_id, id_prefix))
        ),
    )


# Bare NITF stories have no id, and their whitespace is preserved.
BARE_NITF = FeedType(
    story={
        "guid": combine(
            _headline_guid, attribute(nitf.ISSUE_DATE, "norm"), text(nitf.HEADLINE)
        ),
        "title": text(nitf.HEADLINE),
        **nitf.post_rules(".", lambda value: value, photos_have_guids=False),
    },
    entry=_wire_entry_rules(text("id")),
)

RSS = FeedType(
    story={
        "guid": text("guid"),
        "title": text("title"),
        "post_title": text("title"),
        "content": text("description"),
        "excerpt": text("description").then(
            lambda content: substring_before(content, RSS_EXCERPT_MARKER)
        ),
    }
)

RSS_WITH_LEAD_EXCERPT = RSS.with_rules(
    excerpt=text("description").then(
        lambda content: substring(content, 1, RSS_EXCERPT_LENGTH)
    )
)

GENERIC_XML = FeedType(
    story={
        "guid": text("cId"),
        "title": text("headline"),
        "post_date": text("firstPubDateISO8601"),
        "modified": text("createDateISO8601"),
        "post_title": text("headline"),
        "content": text("body"),
        "excerpt": text("abstract"),
    }
)

# Archived articles have one version only, so their sequence number is fixed.
ARCHIVE = FeedType(
    story={
        "guid": _normalized_text("article_uid"),
        "title": text("heading"),
        "sequence_text": constant("0"),
        "post_date": _normalized_text("startdate"),
        "post_title": _normalized_text("heading"),
        "byline": _normalized_text("byline"),
        "distributor": _normalized_text("siteid"),
        "content": _normalized_text("body"),
        "excerpt": _normalized_text("summary"),
        "images": each(
            "images/image",
            Record.of(
                path=First("imagepath"),
                asset=First("asset_uid"),
                caption=First("caption"),
            ),
        ).then(lambda images: transform(images, _archive_image)),
    }
)

BUILT_IN: FeedTypes = MappingProxyType(
    {
        "AP": wire_feed(),
        "APV": BARE_NITF,
        "RSS": RSS,
        "GenericXML": GENERIC_XML,
        "Migration": ARCHIVE,
    }
)
