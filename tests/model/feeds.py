"""Reference model for ingesting feed polls and detecting new and updated stories."""

import re
from functools import cache

from tests.model.data import (
    WHITE_SPACE,
    Row,
    text_content,
    text_before,
    children,
    find,
    group_by,
    detect_change,
    build_key,
    local_name,
    md5,
    normalize_whitespace,
    remove_line_breaks,
    parse_xml,
    filter_changed,
    subtree,
    value,
)
from tests.model.state import fields_by_state_key
from tests.model.stories import (
    gate_stories,
    read_story,
    valid_publishers,
    extract_wire_subjects,
    replace_root_tag,
)

MARKUP_PATTERN = re.compile(
    r"""<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<(?:[^>"']|"[^"]*"|'[^']*')*>""",
    re.DOTALL,
)


def feed_load(data):
    loaded = []
    for poll in data.feed_polls:
        document = remove_line_breaks(poll.body)
        root = parse_xml(document)
        loaded.append(
            poll.plus(
                status="missing" if document is None else "ok" if root else "malformed",
                doc_chars=None if document is None else len(document),
                doc_md5=md5(document),
                root_name=root and local_name(root),
            )
        )
    return loaded


def element_texts(document):
    """Return the raw XML of every element, in document order."""
    texts, open_tags = [], []
    for tag in MARKUP_PATTERN.finditer(document):
        if tag[0][1] not in "!?/":
            open_tags.append((len(texts), tag.start()))
            texts.append(None)
        if tag[0][1] == "/" or tag[0].endswith("/>"):
            index, start = open_tags.pop()
            texts[index] = document[start : tag.end()]
    return texts


def resolve_namespace(element):
    xmlns_attr = ":".join(["xmlns", *element.tagName.split(":")[:-1]])
    while element.parentNode and not element.hasAttribute(xmlns_attr):
        element = element.parentNode
    return element.getAttribute(xmlns_attr) if element.parentNode else None


def find_outermost(element, predicate):
    if predicate(element):
        return [element]
    return [
        item for child in children(element) for item in find_outermost(child, predicate)
    ]


def split(document, publisher):
    root = parse_xml(document)
    name = publisher.item_element
    uri = publisher.item_namespace
    if root is None:
        return []
    items = find_outermost(
        root, lambda e: uri and local_name(e) == name and resolve_namespace(e) == uri
    )
    items = items or find_outermost(root, lambda e: e.tagName == name)
    xml_by_element = dict(zip(subtree(root), element_texts(document), strict=True))
    return [
        xml_by_element[item]
        for item in (items[::-1] if publisher.is_reversed else items)
    ]


@cache
def valid_publisher_polls(data):
    """Return polls from valid publishers with their change status (None if a poll has no items)."""
    polls, digests = [], {}
    for poll in feed_load(data):
        if publisher := valid_publishers(data).get(poll.pub_key):
            texts = split(remove_line_breaks(poll.body), publisher)
            digest = md5("".join(texts))
            status, old = (
                detect_change(digests, publisher.feed_key, digest)
                if texts
                else (None, None)
            )
            row = poll.plus(
                load_status=poll.status, status=status, digest=digest, old_digest=old
            )
            feed_fields = {
                "publisher": publisher,
                "feed_key": publisher.feed_key,
                "route": publisher.route,
            }
            polls.append(row.plus(**feed_fields, texts=texts, item_count=len(texts)))
    return polls


def feed_gate(data):
    return [poll for poll in valid_publisher_polls(data) if poll.status]


@cache
def feed_split(data):
    return [
        poll.plus(pos=pos, item_xml=text, root=parse_xml(text))
        for poll in valid_publisher_polls(data)
        for pos, text in enumerate(poll.texts)
    ]


def feed_ingest(data):
    def extract_guid(item):
        guids = find(item.root, "guid") if item.route == "single" else []
        return next(map(text_content, guids), None)

    return [
        item.plus(item_guid=extract_guid(item))
        for item in filter_changed(feed_split(data))
    ]


def multiphase_entries(data):
    entries = []
    for item in feed_split(data):
        if item.route == "multi" and item.publisher.feed_type in ("AP", "APV"):
            guid = value(item.root, "id")
            if item.publisher.feed_type == "AP":
                guid = guid.partition("urn:publicid:wire.example:")[2]
            links = [
                e.getAttribute("href")
                for e in find(item.root, "link", {"rel": "enclosure"})
            ]
            entries.append(
                item.plus(
                    guid=guid,
                    title=value(item.root, "content"),
                    update_test=value(item.root, "updated"),
                    subjects=extract_wire_subjects(item.root),
                    links=[link.strip(WHITE_SPACE) for link in links],
                    link_url="".join(links[:1]),
                )
            )
    return entries


@cache
def documents(data):
    return {
        row.url: remove_line_breaks(row.body)
        for row in data.linked_docs
        if row.body is not None
    }


@cache
def multiphase_gate(data):
    classified, versions = [], {}
    for entry in filter_changed(multiphase_entries(data)):
        entry_key = build_key("content", entry.publisher.source_type, entry.guid)
        old = versions.get(entry_key, "")
        if entry.update_test == "":
            status = "skipped"
        elif entry.update_test == old:
            status = "same"
        elif entry.link_url.strip(WHITE_SPACE) not in documents(data):
            status = "missing"
        else:
            status, _ = detect_change(versions, entry_key, entry.update_test)
        classified.append(
            entry.plus(entry_key=entry_key, old_update_test=old, status=status)
        )
    return classified


def linked_concat(data):
    concatenated = []
    for entry in multiphase_gate(data):
        if entry.status in ("new", "updated", "missing"):
            texts = [documents(data).get(link) for link in entry.links]
            concatenated.append(
                entry.plus(
                    link_count=len(texts),
                    missing_count=texts.count(None),
                    source_url=entry.links[-1] if texts else None,
                    joined_text="".join(texts) if texts and None not in texts else None,
                )
            )
    return concatenated


@cache
def phase_stories(data):
    single_phase_items = [
        item for item in filter_changed(feed_split(data)) if item.route == "single"
    ]
    stories = [
        item.plus(source_url=None, xml=item.item_xml) for item in single_phase_items
    ]
    for entry in filter_changed(multiphase_gate(data)):
        url = entry.link_url.strip(WHITE_SPACE)
        stories.append(entry.plus(source_url=url, xml=documents(data)[url]))
    stories.sort(key=lambda row: (row.poll_id, row.pos))
    return [
        row.plus(story_text=replace_root_tag(row.xml, row.publisher)) for row in stories
    ]


@cache
def story_ingest(data):
    records = [
        read_story(row, row.publisher, row.story_text) for row in phase_stories(data)
    ]
    return filter_changed(gate_stories(records, {}))


def all_readable_stories(data):
    """Return every parseable story from every poll, bypassing change detection."""
    sources = [
        (item, item.item_xml) for item in feed_split(data) if item.route == "single"
    ]
    for entry in multiphase_entries(data):
        if entry.update_test != "":
            sources.append(
                (entry, documents(data).get(entry.link_url.strip(WHITE_SPACE)))
            )
    sources.sort(key=lambda source: (source[0].poll_id, source[0].pos))
    records = [
        read_story(row, row.publisher, replace_root_tag(xml, row.publisher))
        for row, xml in sources
    ]
    return [record for record in records if record.status == "ok"]


def raw_download_ingest(data):
    polls_by_id = {poll.poll_id: poll for poll in valid_publisher_polls(data)}
    rows = []
    for poll in data.feed_polls:
        matched = polls_by_id.get(poll.poll_id)
        if poll.body is None:
            continue
        if poll.body == "" or matched is None:
            status = "no_publisher" if poll.body else "empty"
        else:
            status = matched.status or {"ok": "no_items"}.get(
                matched.load_status, "malformed"
            )
        items = (
            enumerate(matched.texts) if status in ("new", "updated") else [(-1, None)]
        )
        rows += [
            poll.plus(status=status, pos=pos, item_xml=text) for pos, text in items
        ]
    return rows


def incremental_ingest(data):
    fields = {}
    for rows, key_column, name, value_column in (
        (valid_publisher_polls(data), "feed_key", "md5", "digest"),
        (multiphase_gate(data), "entry_key", "updateTest", "update_test"),
        (story_ingest(data), "content_key", "md5", "story_md5"),
    ):
        for row in filter_changed(rows):
            field = Row(
                state_key=row[key_column],
                field_name=name,
                field_value=row[value_column],
            )
            fields[field.state_key, name] = field.plus(poll_id=row.poll_id)
    return list(fields.values())


def multilink_ingest(data):
    digests, versions = (
        {
            state_key: fields.get(name)
            for state_key, fields in fields_by_state_key(data).items()
        }
        for name in ("md5", "updateTest")
    )
    statuses = {
        p.poll_id: detect_change(digests, p.feed_key, p.digest)[0]
        for p in feed_gate(data)
    }
    loads = []
    for entry in multiphase_entries(data):
        entry_key = build_key("content", entry.publisher.source_type, entry.guid)
        texts = [documents(data).get(link) for link in entry.links]
        has_changed = entry.update_test not in ("", versions.get(entry_key))
        if (
            statuses[entry.poll_id] != "same"
            and has_changed
            and texts
            and None not in texts
        ):
            versions[entry_key] = entry.update_test
            link_fields = {"link_count": len(texts), "joined_text": "".join(texts)}
            loads.append(
                entry.plus(
                    entry_key=entry_key, source_url=entry.links[-1], **link_fields
                )
            )
    return [
        rows[-1].plus(load_count=len(rows))
        for rows in group_by(loads, "entry_key").values()
    ]


def extract_nitf_values(root):
    def filter_by_tag(elements, *names):
        return [element for element in elements if element.tagName in names]

    def find_siblings(element, name, side):
        siblings = children(element.parentNode)
        index = siblings.index(element)
        return filter_by_tag(
            siblings[:index] if side == "before" else siblings[index + 1 :], name
        )

    def get_first_attribute(elements, name):
        return next(
            (e.getAttribute(name) for e in elements if e.hasAttribute(name)), ""
        )

    nodes = subtree(root)
    photos = [
        e
        for e in filter_by_tag(nodes, "media")
        if e.getAttribute("media-type") == "Photo"
    ]
    blocks = filter_by_tag(nodes, "block")
    main_blocks = [block for block in blocks if block.getAttribute("id") == "Main"]
    paragraphs = [e for e in filter_by_tag(nodes, "p") if e.parentNode in main_blocks]
    pngs = [
        e
        for e in filter_by_tag(nodes, "media-reference")
        if "png" in e.getAttribute("mime-type")
    ]
    metadata = [
        e for png in pngs for e in find_siblings(png, "media-metadata", "before")[-1:]
    ]
    markup_blocks = [
        block
        for block in blocks
        if filter_by_tag(subtree(block), "em", "org", "person")
    ]
    trailing_headlines = [
        e for e in filter_by_tag(nodes, "hl2") if not find_siblings(e, "p", "after")
    ]
    return {
        "photo_count": str(len(photos)),
        "last_paragraph": normalize_whitespace(
            "".join(map(text_content, paragraphs[-1:]))
        ),
        "issue_day": text_before(
            get_first_attribute(filter_by_tag(nodes, "date.issue"), "norm"), "T"
        ),
        "png_name": get_first_attribute(metadata, "value"),
        "marked_block": get_first_attribute(markup_blocks, "id"),
        "headlines_only": "true" if trailing_headlines else "false",
    }


def xpath_values(data):
    null_fields = dict.fromkeys(extract_nitf_values(parse_xml("<a/>")))
    parsed_docs = [
        (row, parse_xml(remove_line_breaks(row.body))) for row in data.linked_docs
    ]
    return [
        row.plus(
            well_formed=root is not None,
            **(extract_nitf_values(root) if root else null_fields),
        )
        for row, root in parsed_docs
    ]


def xml_first_values(data):
    extracted = []
    for row in data.linked_docs:
        root = parse_xml(remove_line_breaks(row.body))
        elements = subtree(root) if root else []
        references = [e for e in elements if local_name(e) == "media-reference"]
        photos = [e for e in elements if local_name(e) == "media"]
        photos = [e for e in photos if e.getAttribute("media-type") == "Photo"]
        urls = [
            e.getAttribute("source")
            for e in references
            if e.parentNode in photos and e.getAttribute("name") == "AP Photo"
            if e.hasAttribute("source")
        ]
        names = [
            e.getAttribute("name") for e in references[:1] if e.hasAttribute("name")
        ]
        extracted.append(
            row.plus(
                well_formed=root is not None,
                headline=next(
                    (text_content(e) for e in elements if local_name(e) == "hl1"), None
                ),
                first_media_name=next(iter(names), None),
                photo_url="".join(urls[:1]) if root else None,
            )
        )
    return extracted
