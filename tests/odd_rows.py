"""Edge-case rows for every input table.

All data is synthetic, and the malformed XML and JSON are intentional.
"""

import json
from datetime import datetime

from tests.model.data import BACKSLASH
from tests.tables import (
    make_answer,
    make_arrival,
    entry,
    item,
    nitf_xml,
    make_poll,
    publisher,
    make_reply,
    make_request,
    make_sighting,
    make_state_write,
    make_subscriber,
    make_wire_publisher,
    wire_story_xml,
)

EDGE_CASE_TEXT = (
    f' In 2025\t\tcafé éé 🌧🌧 {chr(0xFFFD) * 2}{chr(0x7F)}{chr(0xA0)} "said" {BACKSLASH}u201Cx'
    f'{BACKSLASH}u201d {BACKSLASH}u003c {BACKSLASH * 3}" &lt;b&gt;&#13;&#10;&#10; '
)
NORTH_KEY_PREFIX = "delivered:WordPress:north:Gazette:content:local:"


def photo_xml(guid, *source_urls, name=" My Photo (1)!.v2.jpg"):
    references = "".join(
        f'<media-reference name="AP Photo" source="{url}"/>' for url in source_urls
    )
    return (
        f'<media media-type="Photo"><media-metadata name="managementId" value="{guid}"/>'
        f'<media-metadata name="OriginalFileName" value="{name}"/>{references}'
        "<media-caption><p> A  <b>bold</b> caption</p><p/></media-caption></media>"
    )


def article(uid, *asset_uids):
    images = "".join(
        f"<image><imagepath> http://img.example/{index} </imagepath>"
        f"<asset_uid>{asset_uid}</asset_uid></image>"
        for index, asset_uid in enumerate(asset_uids)
    )
    content = "<heading> Old  news </heading><body><![CDATA[ <p>a\n b</p> ]]></body>"
    return f"<article><article_uid> {uid} </article_uid>{content}<images>{images}</images></article>"


RICH_NITF = nitf_xml(
    'Vela\'s "plan":  A-B? <i>é</i>',
    head="<byline><byttl>Staff</byttl> By  Someone</byline><distributor/>",
    content='<block id="Main"><p> One <b>two</b>\n three </p><p/></block>'
    '<block id="Side"><p>no</p></block><block id="Main"><hl2>Sub</hl2><hl2>no</hl2></block>'
    + photo_xml("p0")
    + photo_xml("p0", "first", " last ")
    + photo_xml("p0", "again")
    + photo_xml("p1", "recorded", name=".php.")
    + photo_xml("", "a", name="nodot")
    + photo_xml("", "b")
    + '<media media-type="Video"/>',
    norm="202503",
)

PUBLISHERS = [
    publisher("town", item_out_root='<item xmlns:dc="urn:dc">', cat="Top News/World"),
    publisher("late:town", re_sort_order="reverse", cat="md5"),
    publisher("http://town", cat=None, phase_type="SINGLEPHASE"),
    publisher("spaced", item_namespace="urn:story", pubid="+007", source_type=None),
    publisher("a*[b]", update_check_type=None, url=None),
    publisher("counted", update_check_type="SEQUENCE"),
    publisher("twostep", phase_type="TwoStep"),
    publisher("unmapped", phase_type="MultiPhase"),
    publisher("untyped", feed_type=None),
    publisher("blind", item_element=None),
    publisher("huge", pubid="4000000000"),
    publisher("padded", pubid=" 7"),
    publisher("bare", feed_type="APV", item_element="nitf"),
    publisher("export", feed_type="GenericXML", item_element="story"),
    publisher("atom", feed_type="Atom", item_element="entry"),
    publisher("archive", feed_type="Migration", item_element="article"),
    make_wire_publisher("linked", update_check_type="sequence"),
]

SUBSCRIBERS = [
    make_subscriber("north", "town"),
    make_subscriber("north", "late:town", catid="06", catname=None, userid=None),
    make_subscriber("", "town", site_name=None, sub_type="wordpress", userid="é\t"),
    make_subscriber("hook", "town", sub_type="Other", catid=None),
    make_subscriber("typeless", "town", sub_type=None),
    make_subscriber("homeless", "town", api_url=None),
    make_subscriber("uncategorised", "town", catid="five"),
    make_subscriber("east", "late:town"),
    make_subscriber("short", "town", sub_key="subscribers:town"),
    *(
        make_subscriber("north", feed)
        for feed in ("a*[b]", "counted", "bare", "archive", "linked")
    ),
    make_subscriber("north", "again:linked", catid="7"),
]

POLLS = [
    make_poll(1, "town", item("a"), item("b"), item("a")),
    make_poll(1, "town", item("a"), item("b"), item("a")),
    make_poll(2, "town", item("a"), "\r\n<!-- <item/> -->", item("b"), item("a")),
    make_poll(3, "town", "<![CDATA[<item/>]]>"),
    make_poll(4, "town", item("b"), item("a", text=EDGE_CASE_TEXT), item("")),
    make_poll(5, "http://town", item("b"), item("a", text=EDGE_CASE_TEXT), item("")),
    make_poll(
        6,
        "late:town",
        '<item note="a>b/>"/>',
        "<item><item><guid>in</guid></item></item >",
    ),
    make_poll(7, "late:town", item("b", "Changed"), "<items/><x:item/>", item("é🌧")),
    make_poll(
        8,
        "spaced",
        '<g xmlns:s="urn:story"><s:item><s:guid>n</s:guid></s:item></g>',
        item("c"),
    ),
    make_poll(
        9, "spaced", '<g xmlns="urn:story"><item xmlns="">1</item><item>2</item></g>'
    ),
    make_poll(10, "spaced", item("http://c")),
    make_poll(
        11, "town", body='<?xml version="1.0" encoding="ISO-8859-1"?>' + item("é")
    ),
    make_poll(12, "town", body=None),
    make_poll(13, "town", body=""),
    make_poll(14, "town", item("a & b")),
    make_poll(15, "town", item(chr(1))),
    make_poll(16, "town", body='<!DOCTYPE r [<!ENTITY e "x">]><r>&e;</r>'),
    make_poll(17, "town", body="<rss><item>"),
    *(
        make_poll(20 + index, feed, item("d"))
        for index, feed in enumerate(
            ["twostep", "unmapped", "untyped", "blind", "huge", "gone"]
        )
    ),
    make_poll(
        30, "linked", entry("w", "t1", " u1 ", "side", "side"), entry("x", "", "u1")
    ),
    make_poll(
        31,
        "linked",
        entry("w", "t1", "lost"),
        entry("y", "t1", "lost"),
        entry("z", "t1"),
    ),
    make_poll(32, "linked", entry("w", "t2", "lost"), entry("y", "t1", "html", "lost")),
    make_poll(33, "linked", entry("w", "t2", "u2"), entry("w", "t0", "u1"), "<entry/>"),
    make_poll(
        34,
        "linked",
        entry("parts", "t", "side", " u2", "side"),
        entry("gap", "t", "u1", "lost"),
    ),
    make_poll(40, "archive", article("m", "i", "i", "", ""), article("n")),
    make_poll(41, "archive", article("m", "j"), fetched_at=datetime(2025, 3, 1)),
    make_poll(42, "a*[b]", item("k"), item("k", text="Other")),
    make_poll(43, "counted", item("s")),
]

LINKED_DOCS = [
    {"fetch_id": fetch_id, "url": url, "body": body}
    for fetch_id, url, body in [
        (1, "u1", wire_story_xml("w", 9)),
        (2, "u1", wire_story_xml("w", 1, RICH_NITF, ["Sport", "Art: Old"])),
        (2, "u1", wire_story_xml("w", 1, RICH_NITF, ["Sport", "Art: Old"])),
        (3, "u1", None),
        (4, "u2", wire_story_xml("w", 2)),
        (5, "side", "<hl1>\r\nside</hl1>"),
        (6, "html", "<html><hr></html>"),
        (7, "lost", None),
    ]
]

STORIES = [
    ("town", item("a", text=EDGE_CASE_TEXT)),
    ("late:town", item("a", EDGE_CASE_TEXT, "Edited")),
    ("town", item("a", text=EDGE_CASE_TEXT)),
    ("http://town", item("007", " a  TITLE", "")),
    ("late:town", item("007", " a  TITLE", "")),
    ("town", "<item><x><guid>deep</guid></x><dc:title>Prefixed</dc:title></item>"),
    ("spaced", item(" http://padded ", "", "Edited")),
    ("a*[b]", item("k")),
    ("a*[b]", item("k", text="Other")),
    ("counted", item("s")),
    *(
        (
            "linked",
            wire_story_xml(
                "w", sequence_no, RICH_NITF, ["Sport", "", "Art: Old", "sport", "Sport"]
            ),
        )
        for sequence_no in (3, "007", 7, "x", 5, "+8")
    ),
    *(("linked", wire_story_xml("v", sequence_no)) for sequence_no in ("x", 2)),
    ("linked", "<entry/>"),
    ("bare", RICH_NITF),
    ("bare", "<nitf/>"),
    (
        "export",
        "<x:other><cId>g</cId><body> <p>a</p> <p>&lt;b&gt;</p></body></x:other>",
    ),
    (
        "atom",
        '<entry><id> i </id><category term="t"/><category/><category term="t"/></entry>',
    ),
    ("archive", article("m", "i", "i", "", "")),
    ("town", None),
    ("town", "<item>"),
    ("untyped", item("u")),
    ("huge", item("u")),
    ("gone", item("u")),
]

SIGHTINGS = [
    *(("odd", value) for value in ("a", "a", "b", "a", "", None, "")),
    ("odd", None, None, "reset"),
    ("odd", None, None, "reset"),
    ("odd", "", "CONTENT"),
    ("odd:reset first", None, "int", "reset"),
    ("odd:reset first", "a"),
    *(
        ("odd", value, "INT")
        for value in ("x", "3", "+5", "005", "4", " 9", "2147483648", None, "6")
    ),
    *(
        ("odd", value, mode)
        for value, mode in [(None, "date"), ("a", None), ("a", "date")]
    ),
]

STATE_WRITES = [
    ("plain", "f", "1"),
    ("plain", "f", None),
    ("plain", "g", "1"),
    ("plain", "g", "ignored", "del"),
    ("plain", "h", None, "del"),
    ("plain", "h", ""),
    ("plain", "h", "2", "expire"),
    ("feeds:town", "md5", "old"),
    ("content:local:a", "md5", ""),
    ("content:local:a", "subscribers:north:town", "x"),
    ("content:local:007", "title", "No digest"),
    (NORTH_KEY_PREFIX + "a", "id", "123456"),
    (NORTH_KEY_PREFIX + "a", "md5", "old"),
    (NORTH_KEY_PREFIX + "a", "location", "here"),
    (NORTH_KEY_PREFIX + "a:category:5", "id", "5"),
    (NORTH_KEY_PREFIX + "a:category:06", "id", "06"),
    (NORTH_KEY_PREFIX + "a:category:06", "id", None, "del"),
    (NORTH_KEY_PREFIX + "a:image:x:category:1", "id", "9"),
    (NORTH_KEY_PREFIX + "a:image:x:category:1", "postid", "1"),
    (NORTH_KEY_PREFIX + "w", "id", "123457"),
    (NORTH_KEY_PREFIX + "w", "sequence", "04"),
    (NORTH_KEY_PREFIX + "w", "location", "here"),
    (NORTH_KEY_PREFIX + "w:image:p1", "id", "10"),
    (NORTH_KEY_PREFIX + "w:image:", "id", "11"),
    (NORTH_KEY_PREFIX + "v", "id", "8"),
    (NORTH_KEY_PREFIX + "v", "sequence", "x"),
    (NORTH_KEY_PREFIX + "v", "location", "nowhere"),
    (NORTH_KEY_PREFIX + "007", "id", ""),
    (NORTH_KEY_PREFIX + "007", "md5", ""),
    (NORTH_KEY_PREFIX + "orphan:category:1", "name", "News"),
    (NORTH_KEY_PREFIX + "r11", "md5", "planned"),
    (NORTH_KEY_PREFIX + "r11:category:5", "id", "5"),
    ("delivered:short", "other", "x"),
]

UPLOAD_PAYLOAD = {
    "post_id": 4,
    "postlocation": "p/4",
    "guid": None,
    "name": "a  b!.jpg",
    "featured": True,
}

REQUESTS = [
    make_request(
        1,
        payload=json.dumps(
            {"title": "T", "content": EDGE_CASE_TEXT, "tags": [7, "8", 1.5, 7]}
        ),
    ),
    make_request(
        2, payload='{"title":{"raw":"T"},"content":"","tags":3}', check_field="md5"
    ),
    make_request(3, payload='{"title":"T"} x', check_field="id", check_value="checked"),
    make_request(
        4,
        "post_update",
        payload='[{"title":"[U]"},1]',
        delivered_key=NORTH_KEY_PREFIX + "a",
    ),
    make_request(
        5, sub_key="subscribers:gone", payload='{"caption":null,"content":12}'
    ),
    make_request(6, "meta", endpoint="p/1/meta", pos=0),
    make_request(
        7,
        "media",
        payload=json.dumps(UPLOAD_PAYLOAD),
        delivered_key=NORTH_KEY_PREFIX + "r1",
    ),
    make_request(
        8,
        "media",
        payload=json.dumps(UPLOAD_PAYLOAD),
        delivered_key=NORTH_KEY_PREFIX + "r1",
    ),
    make_request(9, "media", delivered_key=NORTH_KEY_PREFIX + "r1"),
    *(make_request(request_id) for request_id in (10, 11, 11, 12, 13, 14, 15, 16)),
    make_request(17, delivered_key=NORTH_KEY_PREFIX + "r2"),
]

REPLIES = [
    make_reply(1, 201, '{"guid":{"id":9},"id":1}', "p/1"),
    make_reply(1, 500, "", attempt=2),
    make_reply(2, None),
    make_reply(2, 299, ' [ {"id":"2"} ] ', "p/2", attempt=2),
    make_reply(3, 200, '{"id":true}', "p/3", attempt=2),
    make_reply(4, 200, '{"id":4}'),
    make_reply(5, 200, '{"id":5}', "p/5"),
    make_reply(7, 201, '{"id":70}'),
    make_reply(8, 201, '{"id":80}'),
    make_reply(8, 201, '{"id":80}'),
    make_reply(9, 300, '[{"message":"Bad tags[0]"}]'),
    make_reply(10, 500, '[{"message":"a"},{"message":"b"}]'),
    make_reply(10, 200, '{"id":10}', attempt=3),
    make_reply(11, 199, "<html>", attempt=2),
    make_reply(12, 404, '{"message":"raw"}', attempt=2),
    make_reply(13, 200, '{"id":[13]}'),
    make_reply(14, 200, "{'id':14}"),
    make_reply(15, 200, '{"id":15}]'),
    make_reply(17, 200, '{"id":17}'),
    make_reply(99, 503, "[warn] no such request"),
]

POST_META = [
    {"key": "feedKey", "value": "f"},
    {"key": "deliveredStoryKey", "value": NORTH_KEY_PREFIX + "a"},
]

READ_BACKS = [
    ("here", '{"id":1,"title":{"rendered":"Old"}}'),
    (
        "here",
        json.dumps([{"id": "1", "status": "draft", "tags": [2, 1], "meta": POST_META}]),
    ),
    ("here", '{"code":"gone"}'),
    ("there", '{"id":2,"title":"plain","categories":[3]}'),
    ("there", '{"id":2,"title":{"rendered":"cut'),
    ("nowhere", None),
    (
        "nowhere",
        json.dumps(
            {"id": 8, "categories": [1, "x", 2.5, 3], "meta": ["x", 7, *POST_META]}
        ),
    ),
    (
        "spelled",
        '{"id":1.50,"status":1e3,"meta":[{"key":"deliveredStoryKey","value":[]}]}',
    ),
    (
        "child",
        json.dumps(
            {
                "id": 9,
                "meta": [{**POST_META[1], "value": NORTH_KEY_PREFIX + "a:image:x"}],
            }
        ),
    ),
]

FAILURES = [
    {
        "stage": "delivery",
        "feed_key": "feeds:new",
        "content_key": "content:local:a",
        "delivered_key": NORTH_KEY_PREFIX + "a",
        "sub_key": "subscribers:north:town",
        "note_text": "f(x); g",
    },
    {
        "stage": "story_reader",
        "content_key": "content:local:007",
        "tuple_text": "",
        "host_name": "",
    },
    {
        "stage": "feed_reader",
        "feed_key": "feeds:town",
        "content_key": "content:untouched",
    },
    {
        "stage": "feed_reader",
        "feed_key": "feeds:town",
        "exception_text": "Timeout\n\tat step",
    },
    {"stage": "Delivery", "feed_key": "feeds:untouched"},
    {
        "stage": "delivery",
        "feed_key": "feeds:town",
        "delivered_key": NORTH_KEY_PREFIX + "r11",
    },
]

ANSWERS = [
    make_answer(NORTH_KEY_PREFIX + "w", "post", 503, '[{"message":"Busy"}]', attempt=2),
    make_answer(
        NORTH_KEY_PREFIX + "w", "post", 201, '{"id":"1\\"0"}', "p/10", try_no=2
    ),
    make_answer(NORTH_KEY_PREFIX + "w", "media", 201, '{"id":11}', seq=1, try_no=2),
    make_answer(NORTH_KEY_PREFIX + "w", "media_meta", 500, "Not yet", seq=1, try_no=2),
    make_answer(NORTH_KEY_PREFIX + "w", "meta", None, try_no=2, attempt=2),
    make_answer(NORTH_KEY_PREFIX + "m", "post", 201, '{"id":20}', "p/20"),
    make_answer(NORTH_KEY_PREFIX + "m", "media", 201, '{"id":21}', "m/21"),
    make_answer(NORTH_KEY_PREFIX + "m", "featured", 403, "<html>No</html>", attempt=2),
    make_answer(NORTH_KEY_PREFIX + "m", "featured", 200, "{}", attempt=3),
    make_answer(NORTH_KEY_PREFIX + "n", "post", 201, '{"id":30}'),
    make_answer(NORTH_KEY_PREFIX + "k", "post", 200, "Thanks", "p/40"),
]

TABLES = {
    "publishers": PUBLISHERS,
    "subscribers": SUBSCRIBERS,
    "taxonomy": [
        {
            "tax_key": f"taxonomy:WordPress:north:{feed_type}:tag:{subject}",
            "tag_id": tag_id,
        }
        for feed_type, subject, tag_id in [
            ("AP", "Sport", "+7"),
            ("AP", "Art: Old", "3"),
            ("AP", "sport", "x"),
            ("RSS", "null", "1"),
        ]
    ],
    "feed_polls": POLLS,
    "linked_docs": LINKED_DOCS,
    "story_docs": [
        make_arrival(arrival_id, *story) for arrival_id, story in enumerate(STORIES)
    ]
    * 2,
    "sightings": [
        make_sighting(sighting_id, *row)
        for sighting_id, row in enumerate(SIGHTINGS, -5)
    ]
    * 2,
    "state_writes": [
        make_state_write(write_id, *row) for write_id, row in enumerate(STATE_WRITES)
    ][::-1],
    "site_requests": REQUESTS,
    "site_replies": REPLIES,
    "site_answers": ANSWERS * 2,
    "site_posts": [
        {"read_id": read_id, "post_location": location, "body": body}
        for read_id, (location, body) in enumerate(READ_BACKS)
    ],
    "failures": [
        {"failure_id": failure_id, **row} for failure_id, row in enumerate(FAILURES)
    ]
    * 2,
}
