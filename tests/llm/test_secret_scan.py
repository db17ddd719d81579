"""Test detection of plaintext and encoded secrets. All credentials are fake test data."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import random
import re
import zlib
from itertools import product
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from tests.compare import assert_rows
from tests.llm.corpus import evaluate_column, generate_text, write_corpus
from wiredesk.llm.kernels import layers
from wiredesk.llm.queries import secret_spans
from wiredesk.llm.secret_scan import RULES, _scan, find_secrets, format_spans

SECRET = "token = 'made-up-value"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
PATTERNS = {
    "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": "(AKIA[A-Z0-9]+)",
    "hex": "([0-9a-f]+)",
}
MIN_LENGTHS = {"assign": 8, "access": 16, "hex": 32}
HARMLESS_ESCAPES = 'a%20b %2525 \\u00e9 \\"q\\" &amp;amp; \uff21 \u200b'
EDGE_CASE_TEXTS = [
    f'🌧 "API_KEY": "{ACCESS_KEY}" and {ACCESS_KEY[:15]}',
    f"secret={'0f' * 16} {'a' * 31}",
    "token=secret: swallowed-by-the-short-match",
    "to\u212aen=not-an-ascii-letter, passwd\t=not-a-space",
]
COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]


def make_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04X}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": make_base64_encoder(bytes),
    "gzip": make_base64_encoder(lambda data: gzip.compress(data, mtime=0)),
    "zlib": make_base64_encoder(zlib.compress),
}


def reference_base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex]) >= MIN_LENGTHS[kind]
    ]
    spans = ",".join(span for *_, span in sorted(matches))
    counts = {f"n_{kind}": spans.count(kind) for kind in PATTERNS}
    return {
        **counts,
        "spans": spans,
        "base_sha256": hashlib.sha256(spans.encode()).hexdigest(),
    }


def test_plaintext_secrets_match_reference_and_encoded_secrets_only_add_spans(
    spark, documents, tmp_path
):
    rows = documents + [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 2)
    ]
    mixed_row = {"doc_id": -1, "text": f"{ACCESS_KEY} token%3Dmade-up-value"}
    expected = [row | reference_base_spans(row["text"]) for row in [*rows, mixed_row]]
    expected[-1]["spans"] += ",assign:21:42"
    assert_rows(
        secret_spans(spark, write_corpus(tmp_path, documents=[*rows, mixed_row])),
        expected,
    )


def test_decodes_all_three_layer_encoding_combinations(spark):
    blobs = []
    for encoder_chain in product(ENCODERS.values(), repeat=3):
        blob = SECRET
        for encode in encoder_chain:
            blob = encode(blob)
        blobs.append(blob)
    texts = [f"é🌧 {blob} end" for blob in blobs]
    for blob, spans in zip(
        blobs, evaluate_column(spark, format_spans(find_secrets()), texts)
    ):
        assert f"assign:3:{3 + len(blob)}" in spans.split(",")


def test_spans_cover_only_the_encoded_secret(spark):
    embedded = base64.b64encode(
        f"{'. ' * 12}{ACCESS_KEY}0 {'. ' * 12}".encode()
    ).decode()
    lines = base64.encodebytes(f"{'. ' * 24}{ACCESS_KEY}".encode()).decode().strip()
    full_width = "".join(chr(ord(char) + 0xFEE0) for char in ACCESS_KEY)
    utf_16 = base64.b64encode(SECRET.encode("utf-16-be")).decode()
    cases = [
        ("a%20b?q=", quote(quote(SECRET)), "&c%20d", ["url", "url"]),
        ("q=", quote_plus(SECRET), "", ["url", "url"]),
        ("{", r"token\": \"made-up-value", r"\"}", ["unicode"]),
        ("\u200b ", full_width, "\u200b", ["unicode"]),
        (embedded[:32], embedded[32:60], embedded[60:], ["base64"]),
        (lines[:64], lines[64:], "", ["lines", "base64"]),
        ("/v1/x/", ENCODERS["base64"](SECRET), "", ["base64"]),
        (utf_16[:1], utf_16[1:], "", ["base64", "unicode"]),
        ("", quote(gzip.compress(SECRET.encode(), mtime=0)), "", ["url", "gzip"]),
        ("", make_base64_encoder(bz2.compress)(SECRET), "", ["base64", "bzip2"]),
        ("", make_base64_encoder(lzma.compress)(SECRET), "", ["base64", "xz"]),
        ("", make_base64_encoder(zstandard.compress)(SECRET), "", ["base64", "zstd"]),
    ]
    results = evaluate_column(
        spark, find_secrets(), ["".join(case[:3]) for case in cases]
    )
    for (prefix, secret, _, encodings), findings in zip(cases, results):
        spans = [
            (finding["start"], finding["end"], finding["encodings"])
            for finding in findings
        ]
        assert (len(prefix), len(prefix + secret), encodings) in spans


def test_decoding_depth_is_unlimited(spark):
    (findings,) = evaluate_column(
        spark, find_secrets(), [f"token&{'amp;' * 1100}#61;made-up-value"]
    )
    assert [len(finding["encodings"]) for finding in findings] == [1101]


def test_self_reproducing_stream_is_decompressed_once(monkeypatch):
    monkeypatch.setattr(
        layers, "_inflate", lambda encoding, data, max_length: [bytes(data)]
    )
    decoded = list(layers.decode_layers("see \x1f\x8b\x08", allowance=10**6))
    assert [(layer.encoding, is_complete) for layer, is_complete in decoded] == [
        ("", True),
        ("gzip", True),
    ]


def test_reports_decompression_bomb_and_still_finds_other_secrets(spark):
    bomb = ENCODERS["gzip"]("!" * 5_000_000)
    secret = ENCODERS["base64"](SECRET)
    (findings,) = evaluate_column(
        spark, find_secrets(max_decoded=100_000), [f"{bomb} {secret}"]
    )
    spans = {
        (finding["kind"], finding["start"], finding["end"]) for finding in findings
    }
    end = len(bomb) + 1 + len(secret)
    assert {("undecoded", 0, len(bomb)), ("assign", len(bomb) + 1, end)} <= spans


@pytest.mark.parametrize(
    ("filler", "kinds"), [(" ", []), (" \r\n", []), ("!", ["undecoded"])]
)
def test_finds_secret_after_decompression_bomb_in_same_stream(filler, kinds):
    text = ENCODERS["gzip"](
        f"{filler * 500_000} {generate_text(0, 4000)} {quote(SECRET)}"
    )
    assert [finding[0] for finding in _scan(text, RULES, allowance=20_000)] == [
        "assign",
        *kinds,
    ]


def test_long_whitespace_runs_match_like_short_runs():
    gaps = [" " * 500_000, " " * 250_000 + "\t" + " " * 250_000]
    texts = [ENCODERS["gzip"](f"token{gap}= made-up-value") for gap in gaps]
    assert [len(_scan(text, RULES, allowance=20_000)) for text in texts] == [1, 0]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_finds_line_wrapped_base64_in_json_strings(line_end):
    lines = base64.encodebytes(
        gzip.compress(f"{generate_text(0, 200)} {SECRET}".encode())
    ).decode()
    json_text = json.dumps({"file": lines.replace("\n", line_end)})
    for text in (json_text, json.dumps(json_text)):
        assert {finding[0] for finding in _scan(text, RULES, allowance=10**6)} == {
            "assign"
        }


def test_mixed_escape_decoding_scales_linearly_with_depth():
    def nest_escapes(depth):
        return rf"%{'25' * depth}74ok&{'amp;' * depth}#101;n=made-up-v\{'x5c' * depth}x61lue"

    counts = [
        sum(1 for _ in layers.decode_layers(nest_escapes(depth), 0))
        for depth in (24, 48)
    ]
    assert counts[1] < 2.2 * counts[0] < 2000
    assert ("assign", 0, len(nest_escapes(48))) in [
        finding[:3] for finding in _scan(nest_escapes(48), RULES, 0)
    ]


def test_finds_secret_after_literal_backslash():
    text = f"C:\\{quote(quote(SECRET.replace('=', '&#61;')))}"
    assert ("assign", 3, len(text)) in [
        finding[:3] for finding in _scan(text, RULES, 0)
    ]


def test_decodes_escapes_and_base64_with_zero_budget():
    prefix = f"{HARMLESS_ESCAPES} " * 20
    secret = ENCODERS["base64"](quote(quote(SECRET)))
    findings = _scan(prefix + secret, RULES, allowance=0)
    assert findings == [
        ("assign", len(prefix), len(prefix + secret), ("base64", "url", "url"))
    ]


def test_finds_secret_nested_deeper_than_decompression_bomb():
    bomb = ENCODERS["gzip"]("!" * 500_000)
    secret = ENCODERS["zlib"](ENCODERS["gzip"](quote(SECRET)))
    spans = {
        finding[:3] for finding in _scan(f"{bomb} {secret}", RULES, allowance=100_000)
    }
    end = len(bomb) + 1 + len(secret)
    assert spans == {("undecoded", 0, len(bomb)), ("assign", len(bomb) + 1, end)}


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_fully_scans_stream_larger_than_budget(compress):
    text = make_base64_encoder(compress)(f"{generate_text(0, 30_000)} {quote(SECRET)}")
    spans = [finding[:3] for finding in _scan(text, RULES, allowance=20_000)]
    assert spans == [("assign", 0, len(text))]


def test_finds_secrets_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(layers, "BLOCK_BYTES", 2048)
    payload = f"{generate_text(0, 900)} {SECRET}".encode()
    parts = [
        *(encode(SECRET).encode() for encode in [str, *ENCODERS.values()]),
        *(compress(payload) for compress in COMPRESSORS),
        base64.encodebytes(zlib.compress(payload)),
        f"token{' ' * 5000}= made-up-value".encode(),
    ]
    filler = generate_text(1, 700).encode()
    for part, offset in product(parts, (2500, 4070, 4090, 4095)):
        stream = zlib.compress(b" ".join([filler[:offset], part, filler])).decode(
            "latin-1"
        )
        assert {finding[0] for finding in _scan(stream, RULES, allowance=10**6)} == {
            "assign"
        }


def test_fully_decodes_long_text_with_all_escape_types(spark):
    prefix = f"{generate_text(1, 150_000)} {HARMLESS_ESCAPES} {generate_text(2, 500)} "
    secret = quote(SECRET)
    (spans,) = evaluate_column(
        spark, format_spans(find_secrets()), [f"{prefix}{secret} {prefix}"]
    )
    assert spans == f"assign:{len(prefix)}:{len(prefix + secret)}"


def test_excerpt_scan_matches_full_text_scan(monkeypatch):
    long_lines = base64.encodebytes(
        gzip.compress(f"{generate_text(0, 900)} {SECRET}".encode(), mtime=0)
    )
    parts = [
        *(encode(SECRET) for encode in ENCODERS.values()),
        f"%74oken{' ' * 2000}={' ' * 2000}{'made-up-' * 300}",
        f"token = {'made-up-' * 300}&#33;",
        long_lines.decode().replace("+", "%2B"),
        "a%20b",
    ]
    rng = random.Random(0)
    texts = [
        " ".join(
            f"{generate_text(n, rng.choice([0, 150, 400]))} {part}"
            for part in rng.sample(parts, 3)
        )
        for n in range(40)
    ]

    def scan_spans():
        return [
            {finding[:3] for finding in _scan(text, RULES, 10**9)} for text in texts
        ]

    excerpt_spans = scan_spans()
    monkeypatch.setattr(layers, "_excerpts", lambda text: [(0, len(text))])
    assert excerpt_spans == scan_spans()
    assert all(excerpt_spans)
