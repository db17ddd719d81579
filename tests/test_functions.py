"""Example-based and property-based tests for column functions."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, format_string, from_json, lit

from tests.compare import collect_rows
from tests.model import data as model
from tests.model.data import BACKSLASH
from wiredesk.functions import keys, text, xml
from wiredesk.functions.json import json_member, json_object
from wiredesk.functions.xml_reader import Each, First, OwnText
from wiredesk.functions.xpath import (
    DEFAULT_MAX_DEPTH,
    MAX_DEPTH_CONFIG_KEY,
    with_xpath_values,
)

# Each example is a whole column, so a few of them cover hundreds of values.
property_test_settings = settings(
    max_examples=3, deadline=None, derandomize=True, database=None
)

TEXT_FRAGMENTS = [
    *' \t\r\n\v-._"<aZ7+é🌧',
    chr(0xFFFD),
    chr(0x7F),
    BACKSLASH,
    "u2019",
    "u00bb",
    "php",
    "25",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join), min_size=150
)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.sampled_from(["", "x", "[1]", '{"id":2}', '\\": 1.5,']),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["id", "x"]), children),
    max_leaves=3,
)
JSON_TEXTS = st.lists(
    st.builds(
        str.format,
        st.sampled_from(["{}", " [{}] ", "[{},1]", "{}]", "{},1", "{} x", "[[{}]]"]),
        st.fixed_dictionaries({"id": JSON_VALUES}).map(json.dumps),
    ),
    min_size=60,
)


def apply(spark, function, values):
    df = spark.range(1, numPartitions=1).select(
        explode(from_json(lit(json.dumps(values)), "array<string>")).alias("value")
    )
    return [
        row["result"]
        for row in collect_rows(df.select(function("value").alias("result")))
    ]


@pytest.mark.parametrize(
    ("function", "modelled"),
    [
        (text.encode_entities, model.escape_entities),
        (text.hyphenate, model.slugify),
        (text.normalize_space, model.normalize_whitespace),
        (text.strip_newlines, model.remove_line_breaks),
        (text.to_int, model.integer),
    ],
)
@property_test_settings
@given(values=TEXTS)
def test_text_function_matches_reference_model(spark, function, modelled, values):
    values = [*values, None]
    assert apply(spark, function, values) == list(map(modelled, values))


@property_test_settings
@given(values=JSON_TEXTS)
def test_json_member_matches_reference_model(spark, values):
    values = [
        *values,
        None,
        "",
        "{'id':1}",
        '{"id":NaN}',
        '{"id":1,"id":2}',
        '{"id":"[x"}',
    ]
    expected = [model.get_json_member(value, "id") for value in values]
    assert apply(spark, lambda c: json_member(c, "id"), values) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.hyphenate,
            {
                "My  Photo (1)!.jpg": "My-Photo-1.jpg",
                ".php5.": ".php5_.",
                "a.js.": "a.js.",
            },
        ),
        (
            text.to_int,
            {
                "+7": 7,
                "007": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "7\n": None,
            },
        ),
        (
            text.encode_entities,
            {"a\n\nb": "a&#10;b", "🌧": "&#127783;", BACKSLASH + "u00BD": " 1/2"},
        ),
        (
            lambda c: text.encode_entities(c, collapse_repeats=False),
            {"éé": "&#233;&#233;"},
        ),
        (
            lambda c: text.encode_entities(c, keep_controls=True),
            {"\n\né": "\n\n&#233;"},
        ),
        (
            lambda c: text.substring_before(c, "25"),
            {"In 2025": "In 20", "none": "", None: None},
        ),
        (
            lambda c: text.substring_after(c, ":"),
            {"a:b:c": "b:c", "none": "", None: None},
        ),
        (text.escape_for_json, {'a"b': r"a\"b", r"a\"b": r'a\\"b', r"a\\b": r"a\\b"}),
        (
            lambda c: keys.make_key(lit("k"), c),
            {"http://x/https://y": "k:x/https://y", None: "k:null"},
        ),
        (
            lambda c: json_member(format_string('{"a":["1.0",0.5],"id":%s}', c), "id"),
            {
                "1.50": "1.50",
                "1e3": "1e3",
                "-0": "-0",
                "2E+400 ": "2E+400",
                "01.5": None,
            },
        ),
        (
            lambda c: json_member(c, "id"),
            {'{1.5:2,"id":1}': None, '{"id":1.5 2.5}': None},
        ),
        (
            lambda c: json_object(b=c, a=lit(1)),
            {"</": '{"b":"</","a":1}', None: '{"a":1}'},
        ),
    ],
)
def test_known_values(spark, function, cases):
    assert apply(spark, function, list(cases)) == list(cases.values())


def test_long_text_is_encoded_without_truncation(spark):
    long_text = "é" * 300_000 + "x" * 300_000 + "ü"
    assert apply(spark, text.encode_entities, [long_text]) == [
        model.escape_entities(long_text)
    ]


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ("p:*", ["p:a:1", "p:b:2", "p:*", "p:a.1\n"]),
        ("p:?:1", ["p:a:1"]),
        ("*:[1-2]", ["p:a:1", "p:b:2", "P:a:1"]),
        ("p:[^a]*2", ["p:b:2"]),
        (r"p:\*", ["p:*"]),
        ("p:a.1", []),
    ],
)
def test_glob_patterns_match_entire_key(spark, pattern, matching):
    candidate_keys = ["p:a:1", "p:b:2", "P:a:1", "p:*", "p:a.1\n"]
    results = apply(spark, lambda key: keys.matches_glob(key, pattern), candidate_keys)
    assert [
        name for name, is_match in zip(candidate_keys, results) if is_match
    ] == matching


def test_root_name_is_null_for_invalid_xml(spark):
    invalid = [
        None,
        "",
        "<a>",
        "<a>&nbsp;</a>",
        "<a/><b/>",
        "<!DOCTYPE a><a/>",
        "\0".join("<a/> "),
    ]
    assert apply(spark, xml.root_name, ["<x:a/>", *invalid]) == [
        "a",
        *[None] * len(invalid),
    ]


def test_fields_are_read_by_local_name_in_document_order(spark):
    document = '<r><m><m><x:v n="1">a<b>b</b>c</x:v></m><v/><v n="2"><b/>d</v></m></r>'

    def extract_fields(column):
        return xml.read_fields(
            column,
            deep=Each(".//m/v"),
            own=Each(".//v", OwnText()),
            by_path=xml.xpath_field("/r/m/v/@n"),
            absent=First("r/v", default=None),
        )

    assert apply(spark, extract_fields, [document, "<r>"]) == [
        {
            "deep": ["abc", "", "d"],
            "own": ["a", "", "d"],
            "by_path": "2",
            "absent": None,
        },
        None,
    ]


@pytest.mark.parametrize(
    "path", ["a/b", "//a/text()", "//a[contains(@b, 'c')]", "//a["]
)
def test_unsupported_xpath_raises_before_execution(path):
    with pytest.raises(ValueError, match="XPath"):
        xml.xpath_field(path)


def test_full_xpath_handles_malformed_and_edge_case_documents(spark):
    too_deep = "<p>" * 50_000 + "</p>" * 50_000
    cases = {
        '<r xmlns="urn:d"><x:p>no</x:p><p>yes <![CDATA[<y:p>]]></p></r>': (
            True,
            "yes <y:p>",
            "1",
        ),
        '\ufeff<?xml version="1.7" encoding="latin1"?><p>é</p>': (True, "é", "0"),
        "<r/>": (True, "", "0"),
        "<p>" * DEFAULT_MAX_DEPTH
        + "deep"
        + "</p>" * DEFAULT_MAX_DEPTH: (True, "deep", "0"),
        f"<{'n' * 50_000}><p>long</p></{'n' * 50_000}>": (True, "long", "0"),
        "<p"
        + "".join(f" a{n}=''" for n in range(10_001))
        + ">wide</p>": (True, "wide", "0"),
        too_deep: (True, None, None),
        "<p>": (False, None, None),
        None: (False, None, None),
    }
    xml_df = spark.range(1).select(explode(lit(list(cases))).alias("document"))
    result_df = with_xpath_values(
        xml_df, "document", {"text": "//p", "prefixed": "count(//x.p)"}
    )
    rows = result_df.collect()
    assert {
        row.document: (row.well_formed, row.text, row.prefixed) for row in rows
    } == cases
    assert {row.document: row.xpath_error for row in rows if row.xpath_error} == {
        too_deep: MAX_DEPTH_CONFIG_KEY
    }


@pytest.mark.parametrize(
    "expression", ["//a[", "unknown(1)", "count(1)", "$variable", ""]
)
def test_invalid_xpath_error_includes_column_name(spark, expression):
    with pytest.raises(ValueError, match="'headline': invalid XPath"):
        with_xpath_values(spark.range(1), lit("<a/>"), {"headline": expression})


def test_xml_reader_handles_deep_nesting(spark):
    document = "<a>" * 50_000 + "x" + "</a>" * 50_000
    assert apply(spark, lambda c: xml.read_fields(c, text=First("a")), [document]) == [
        {"text": "x"}
    ]
