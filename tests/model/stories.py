"""Reference model for publisher validation and for parsing stories into records and posts."""

from functools import cache
from itertools import dropwhile, takewhile

from tests.model.data import (
    BACKSLASH,
    Row,
    text_content,
    attribute,
    text_before,
    escape_entities,
    find,
    group_by,
    slugify,
    integer,
    is_text,
    detect_change,
    build_key,
    lower,
    md5,
    normalize_whitespace,
    parse_xml,
    filter_changed,
    value,
)

FEED_TYPES = ("AP", "APV", "RSS", "GenericXML", "Migration")


@cache
def all_publishers(data):
    publishers = []
    for row in data.publishers:
        feed_name = row.pub_key.replace("publishers:", "").replace("http://", "")
        route = {"singlephase": "single", "multiphase": "multi"}.get(
            lower(row.phase_type), "unrouted"
        )
        error_checks = {
            "bad_pubid": integer(row.pubid) is None,
            "no_item_element": not row.item_element,
            "unrouted": route == "unrouted",
            "no_mapping": row.feed_type
            not in (FEED_TYPES if route == "single" else ("AP", "APV")),
        }
        publishers.append(
            row.plus(
                pubid=integer(row.pubid),
                feed_name=feed_name,
                feed_key="feeds:" + feed_name,
                is_reversed=row.re_sort_order == "reverse",
                route=route,
                status=next(
                    (error for error, failed in error_checks.items() if failed), "ok"
                ),
            )
        )
    return publishers


def registry_scan(data):
    return [
        row for row in all_publishers(data) if row.pub_key.startswith("publishers:")
    ]


@cache
def valid_publishers(data):
    return {row.pub_key: row for row in all_publishers(data) if row.pubid is not None}


def replace_root_tag(xml, publisher):
    if None in (xml, publisher.item_element, publisher.item_out_root):
        return xml
    return xml.replace(f"<{publisher.item_element}>", publisher.item_out_root)


def extract_wire_subjects(root):
    subjects = find(
        root, "ContentMetadata/SubjectClassification", {"Authority": "AP Subject"}
    )
    return [subject.getAttribute("Value") for subject in subjects]


def own_text(root, path):
    nodes = [node for element in find(root, path)[:1] for node in element.childNodes]
    nodes = [
        node for node in nodes if is_text(node) or node.nodeType == node.ELEMENT_NODE
    ]
    first_text_nodes = takewhile(
        is_text, dropwhile(lambda node: not is_text(node), nodes)
    )
    return "".join(node.data for node in first_text_nodes)


def parse_nitf_photo(media, normalize, has_guid):
    last_reference = find(media, "media-reference", {"name": "AP Photo"})[-1:]
    file_name = attribute(
        find(media, "media-metadata", {"name": "OriginalFileName"}), "value"
    )
    guid = attribute(find(media, "media-metadata", {"name": "managementId"}), "value")
    return Row(
        source_url=(
            normalize(attribute(last_reference, "source")) if last_reference else None
        ),
        image_guid=normalize(guid) if has_guid else None,
        file_name=normalize(file_name),
        title=normalize(text_before(file_name, ".")),
        caption="".join(
            f"<p>{normalize_whitespace(text_content(p))}</p>"
            for p in find(media, "media-caption/p")
        ),
        credit=normalize(value(media, "media-producer")),
        mimetype=(
            normalize(attribute(last_reference, "mime-type"))
            if last_reference
            else None
        ),
    )


def parse_nitf_post(root, start, normalize):
    issued = attribute(find(root, start + "head/docdata/date.issue"), "norm")
    blocks = find(root, start + "body/body.content/block", {"id": "Main"})
    paragraphs = [
        normalize(text_content(p)) for block in blocks for p in find(block, "p")
    ]
    has_subhead = any(find(block, "hl2") for block in blocks)
    subheads = (
        [normalize(value(block, "hl2")) for block in blocks] if has_subhead else []
    )
    photos = find(root, start + "body/body.content/media", {"media-type": "Photo"})
    headline = value(root, start + "body/body.head/hedline/hl1")
    return {
        "issued": issued,
        "title": headline,
        "post_title": normalize(headline),
        "post_date": normalize(
            f"{issued[:4]}-{issued[4:6]}-{issued[6:8]}T{issued[9:11]}:{issued[11:13]}:{issued[13:15]}+00:00"
        ),
        "byline": normalize(own_text(root, start + "body/body.head/byline")),
        "distributor": normalize(own_text(root, start + "body/body.head/distributor")),
        "content": "".join(f"<p>{text}</p>" for text in paragraphs + subheads),
        "excerpt": "".join(paragraphs[:1]) + ("HEADLINES ONLY" if has_subhead else ""),
        "images": [
            parse_nitf_photo(media, normalize, has_guid=bool(start)) for media in photos
        ],
    }


def parse_archive_image(image):
    asset_uid = normalize_whitespace(value(image, "asset_uid"))
    return Row(
        source_url=normalize_whitespace(value(image, "imagepath")),
        image_guid=asset_uid,
        file_name=asset_uid,
        title=asset_uid,
        caption=normalize_whitespace(value(image, "caption")),
        credit=None,
        mimetype=None,
    )


def map_story_fields(root, feed_type):
    def extract_raw(**paths):
        return {name: value(root, path) for name, path in paths.items()}

    def extract_normalized(**paths):
        return {
            name: normalize_whitespace(text)
            for name, text in extract_raw(**paths).items()
        }

    if feed_type == "AP":
        sequence_path = "NewsManagement/ManagementSequenceNumber"
        return {
            **parse_nitf_post(root, "content/nitf/", normalize_whitespace),
            **extract_normalized(
                guid="NewsManagement/ManagementId",
                update_test=sequence_path,
                sequence_text=sequence_path,
            ),
            "view_uri": attribute(find(root, "link", {"title": "AP Article"}), "href"),
            "subjects": extract_wire_subjects(root),
        }
    if feed_type == "APV":
        post = parse_nitf_post(root, "", lambda text: text)
        excluded_chars = " !\"#$%&'()*,-./:;<=>@[]^{}" + BACKSLASH
        return {
            **post,
            "guid": post["issued"]
            + "".join(c for c in post["title"] if c not in excluded_chars),
        }
    if feed_type == "RSS":
        description = value(root, "description")
        return {
            **extract_raw(
                guid="guid", title="title", post_title="title", content="description"
            ),
            "excerpt": text_before(description, "25"),
            "excerpt_chars": description[:25],
        }
    if feed_type == "GenericXML":
        return {
            **extract_raw(guid="cId", title="headline", post_title="headline"),
            **extract_raw(
                post_date="firstPubDateISO8601", modified="createDateISO8601"
            ),
            **extract_raw(content="body", excerpt="abstract"),
        }
    if feed_type == "Migration":
        return {
            **extract_raw(title="heading"),
            **extract_normalized(
                guid="article_uid", post_date="startdate", post_title="heading"
            ),
            **extract_normalized(
                byline="byline", site_id="siteid", content="body", excerpt="summary"
            ),
            "sequence_text": "0",
            "images": [
                parse_archive_image(image) for image in find(root, "images/image")
            ],
        }
    return {
        **extract_normalized(guid="id", post_title="title"),
        **extract_raw(content="content"),
        "subjects": [
            category.getAttribute("term") for category in find(root, "category")
        ],
    }


def read_story(row, publisher, text, feed_types=FEED_TYPES):
    empty_record = row.plus(
        guid=None, title=None, subjects=None, content_key=None, story_md5=None
    )
    if publisher is None:
        return empty_record.plus(status="no_publisher")
    if publisher.feed_type not in feed_types:
        return empty_record.plus(status="unknown_type")
    root = parse_xml(text)
    if root is None:
        return empty_record.plus(status="malformed")
    story = row.plus(subjects=[], images=[], post_date=None, sequence_text=None)
    story = story.plus(**map_story_fields(root, publisher.feed_type))
    return story.plus(
        status="ok",
        publisher=publisher,
        feed_type=publisher.feed_type,
        content_key=build_key("content", publisher.source_type, story.guid),
        story_md5=md5(text),
    )


@cache
def story_records(data, feed_types=FEED_TYPES):
    records = []
    for row in data.story_docs:
        publisher = valid_publishers(data).get(row.pub_key)
        xml = publisher and replace_root_tag(row.story_xml, publisher)
        records.append(read_story(row, publisher, xml, feed_types))
    return records


def readable(data, *feed_types):
    valid_records = [row for row in story_records(data) if row.status == "ok"]
    return [row for row in valid_records if row.feed_type in (feed_types or FEED_TYPES)]


def gate_stories(records, digests):
    results = []
    for row in records:
        if row.status == "ok":
            status, old_md5 = detect_change(digests, row.content_key, row.story_md5)
            results.append(row.plus(status=status, old_md5=old_md5))
    return results


@cache
def story_gate(data):
    return gate_stories(story_records(data), {})


def post_records(data, *feed_types):
    return [row.plus(title=row.post_title) for row in readable(data, *feed_types)]


def story_ap(data):
    return readable(data, "AP")


def story_apv(data):
    return readable(data, "APV")


def post_ap(data):
    return post_records(data, "AP")


def post_apv(data):
    return post_records(data, "APV")


def post_rss(data):
    return post_records(data, "RSS")


def post_generic(data):
    return post_records(data, "GenericXML")


def post_migration(data):
    return post_records(data, "Migration")


def post_images(data):
    return [
        image.plus(arrival_id=row.arrival_id, pos=pos, featured=pos == 0)
        for row in readable(data)
        for pos, image in enumerate(row.images)
    ]


def custom_feed_type(data):
    records = story_records(data, (*FEED_TYPES, "Atom"))
    return [row.plus(title=row.post_title) for row in records if row.status == "ok"]


def story_export(data):
    return [
        row.plus(file_format=file_format)
        for row in readable(data)
        for file_format in ("xml", "json")
    ]


def story_attribution(data):
    attributed_stories = []
    for versions in group_by(filter_changed(story_gate(data)), "content_key").values():
        sources = [(row.publisher.cat, row.publisher.url) for row in versions]
        feeds = {
            slugify(category): url
            for category, url in sources
            if None not in (category, url)
        }
        attributed_stories.append(versions[-1].plus(feeds=feeds))
    return attributed_stories


def entity_encode(data):
    return [
        row.plus(encoded_text=escape_entities(row.story_xml)) for row in data.story_docs
    ]
