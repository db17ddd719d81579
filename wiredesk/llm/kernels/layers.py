"""Decode nested encodings in a text while tracking the source offset of each character.

A decoded layer is a string with one character per byte. Escapes are decoded in place, within an
excerpt that includes their context; base64 runs and compressed streams become separate layers.
An apparent escape may be literal text, so each kind is tried both fully decoded and left as is.
Different decoding orders are tried only for kinds that overlap, so the cost grows with the sum of
their nesting depths rather than the product. Long streams are decompressed in overlapping blocks,
with one layer per block.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import string
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from heapq import merge
from itertools import chain, pairwise

import xxhash
import zstandard

Span = tuple[int, int]

_BASE64 = "[A-Za-z0-9+/_-]"
_BASE64_RUN = re.compile(f"({_BASE64}{{16,}})={{0,2}}")
_PLAIN_WORD = re.compile("[A-Z]?[a-z]+")
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Context kept on each side of an excerpt's escapes: this many characters, plus this many words.
CONTEXT_CHARACTERS = 512
CONTEXT_WORDS = 8
_CONTEXT = re.compile(rf"(?:\s*\S*){{{CONTEXT_WORDS}}}", re.ASCII)

BLOCK_BYTES = 2**20
_MIN_BUFFER_SIZE = 16 * CONTEXT_CHARACTERS
_LONG_WHITESPACE = re.compile(rf"(?<!\s)\s{{{4 * CONTEXT_CHARACTERS},}}", re.ASCII)
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}


def _decode_hex_escape(match: re.Match) -> str:
    return chr(min(int(match[match.lastindex], 16), 0x10FFFF))


def _normalize_full_width(match: re.Match) -> str:
    return unicodedata.normalize("NFKC", match[0])


# Encodings that are decoded in place: (name, pattern, replacement function).
_ESCAPES: list[tuple[str, re.Pattern, Callable[[re.Match], str]]] = [
    ("url", re.compile("%([0-9A-Fa-f]{2})"), _decode_hex_escape),
    # Form encoding uses "+" for space. An adjacent encoded ":" or "=" distinguishes it from base64.
    (
        "url",
        re.compile(r"\+(?<!\+\+)\+*%3[ADad]\+*|%3[ADad]\++"),
        lambda match: match[0].replace("+", " "),
    ),
    (
        "unicode",
        re.compile(
            r"[\\%]u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})"
            r"|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}"
        ),
        _decode_hex_escape,
    ),
    ("unicode", re.compile(r"""\\([\\"'/])"""), lambda match: match[1]),
    (
        "unicode",
        re.compile(r"\\(?<!\\\\)([nrt])"),
        lambda match: _CONTROL_ESCAPES[match[1]],
    ),
    (
        "unicode",
        re.compile("&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"),
        lambda match: html.unescape(match[0]),
    ),
    ("unicode", re.compile("[\uff01-\uff5e]"), _normalize_full_width),
    # Zero-width characters, and the null bytes that UTF-16 puts between ASCII characters.
    ("unicode", re.compile("[\x00\u200b-\u200d\u2060\ufeff]"), lambda match: ""),
    # Line breaks in wrapped base64.
    (
        "lines",
        re.compile(
            f"(?:\n(?<={_BASE64}{{60}}\n)|\r\n(?<={_BASE64}{{60}}\r\n))(?={_BASE64}|=)"
        ),
        lambda match: "",
    ),
]

# Magic bytes of each supported compression format.
_MAGIC = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    "|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\\x28\xb5\x2f\xfd)"
)


@dataclass(frozen=True, eq=False)
class Layer:
    """A text, the parent layer it was decoded from, and a mapping of its spans to the parent's.

    ``followed`` and ``held`` are the escape kinds decoded and skipped on the path to this layer.
    """

    text: str
    parent: Layer | None = None
    encoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None
    is_cut: bool = False
    followed: frozenset[int] = frozenset()
    held: frozenset[int] = frozenset()

    def locate(self, start: int, end: int) -> tuple[int, int, tuple[str, ...]]:
        """Return the corresponding span in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return start, end, tuple(reversed(encodings))


def decode_layers(text: str, allowance: int) -> Iterator[tuple[Layer, bool]]:
    """Yield every layer of the text in preorder, and whether decoding continued from it.

    Decoding stops at a fixed point: content already seen for the same source span at the same or
    a shallower depth is skipped, which also breaks cycles. The traversal is depth-first, so only
    the current layer and its ancestors are kept in memory.

    ``allowance`` limits how much decompressed data a stream and its nested streams may buffer at
    once. A section that exceeds it is truncated and not decoded further, but the rest of its stream
    is still read.
    """
    stack = [(iter([Layer(text)]), allowance)]
    min_depths = {}
    while stack:
        siblings, budget = stack[-1]
        layer = next(siblings, None)
        if layer is None:
            stack.pop()
        elif layer.is_cut:
            yield layer, False
        elif layer.text:
            source_span = layer.locate(0, len(layer.text))[:2]
            state = source_span, _digest(layer.text), layer.followed, layer.held
            if state not in min_depths or len(stack) < min_depths[state]:
                min_depths[state] = len(stack)
                if layer.encoding in _MAGIC.groupindex:
                    budget -= len(layer.text)
                stack.append((_decode_child_layers(layer, budget), budget))
                yield layer, True


def _decode_child_layers(layer: Layer, budget: int) -> Iterator[Layer]:
    for excerpt in _excerpts(layer.text):
        for kind, skipped_kinds in _next_escape_kinds(layer, excerpt):
            unescaped = _unescape_layer(layer, excerpt, *_ESCAPES[kind])
            yield replace(
                unescaped, followed=layer.followed | {kind}, held=skipped_kinds
            )
    for run in _BASE64_RUN.finditer(layer.text):
        if not _PLAIN_WORD.fullmatch(run[0]):
            # Unrelated base64 characters may precede the payload, so try every alignment.
            yield from (_decode_base64_layer(layer, run, offset) for offset in range(4))
    for encoding, start, data in _find_compressed_streams(layer.text):
        span = start, len(layer.text)
        for block, is_truncated in _decompress_blocks(encoding, data, budget):
            yield Layer(
                block, layer, encoding, lambda *_, span=span: span, is_truncated
            )


def _next_escape_kinds(
    layer: Layer, excerpt: Span
) -> Iterator[tuple[int, frozenset[int]]]:
    """Yield each escape kind that can be decoded next, with the kinds to skip from then on."""
    patterns = {
        kind: pattern
        for kind, (_, pattern, _) in enumerate(_ESCAPES)
        if kind not in layer.held and pattern.search(layer.text, *excerpt)
    }

    def find_matches(kind: int) -> Iterator[re.Match]:
        return patterns[kind].finditer(layer.text, *excerpt)

    def overlaps(*kind_pair: int) -> bool:
        spans = merge(*(map(re.Match.span, find_matches(kind)) for kind in kind_pair))
        return any(start < end for (_, end), (start, _) in pairwise(spans))

    kinds = [
        kind
        for kind in patterns
        if any(_ESCAPES[kind][2](m) != m[0] for m in find_matches(kind))
    ]
    if in_progress := [kind for kind in kinds if kind in layer.followed]:
        yield from (
            (kind, layer.held) for kind in kinds if overlaps(kind, in_progress[0])
        )
        return
    for index, kind in enumerate(kinds):
        yield kind, layer.held | {
            prior for prior in kinds[:index] if not overlaps(prior, kind)
        }


def _find_compressed_streams(text: str) -> Iterator[tuple[str, int, memoryview]]:
    """Yield (format, start offset, remaining bytes) for each candidate compressed stream."""
    matches = list(_MAGIC.finditer(text))
    data = memoryview(text.encode("latin-1", "replace") if matches else b"")
    return (
        (match.lastgroup, match.start(), data[match.start() :]) for match in matches
    )


def _decompress_blocks(
    encoding: str, data: memoryview, budget: int
) -> Iterator[tuple[str, bool]]:
    """Yield overlapping decompressed blocks, and whether each one's overlap exceeded the budget."""
    block = ""
    flush_size = 1
    budget = max(budget, _MIN_BUFFER_SIZE)
    for chunk in _inflate(encoding, data, min(BLOCK_BYTES, budget // 4)):
        if chunk and len(block) >= flush_size:
            # A nested stream may store whitespace uncompressed, so its bytes must stay intact.
            nested = _MAGIC.search(block)
            plain_end = nested.start() if nested else len(block)
            block = (
                _LONG_WHITESPACE.sub(_compress_whitespace, block[:plain_end])
                + block[plain_end:]
            )
            overlap = block[_find_overlap_start(block) :]
            if len(overlap) > budget:
                yield block, True
                overlap = overlap[-2 * CONTEXT_CHARACTERS :]
            elif len(overlap) < len(block):
                yield block, False
            # Doubling the flush size keeps the total cost linear when the overlap is long.
            block = overlap
            flush_size = min(2 * len(overlap), budget + 1)
        block += chunk.decode("latin-1")
    yield block, False


def _compress_whitespace(space: re.Match) -> str:
    """Shorten a whitespace run to its two ends, with one of each distinct character in between.

    This is safe because offsets within a stream are not reported.
    """
    run = space[0]
    distinct_chars = "".join(char for char in string.whitespace if char in run)
    return run[:CONTEXT_CHARACTERS] + distinct_chars + run[-CONTEXT_CHARACTERS:]


def _find_overlap_start(block: str) -> int:
    """Return the offset of the first word, excerpt or stream that may depend on the next block."""
    head = block[: -2 * CONTEXT_CHARACTERS]
    tail_start = len(head) - _CONTEXT.match(head[::-1]).end()
    if not tail_start:
        return 0
    excerpt_starts = (start for start, end in _excerpts(block) if end > tail_start)
    stream_starts = (
        start
        for encoding, start, data in _find_compressed_streams(block)
        if not all(_inflate(encoding, data, BLOCK_BYTES))
    )
    return min(
        tail_start, next(excerpt_starts, tail_start), next(stream_starts, tail_start)
    )


def _excerpts(text: str) -> Iterator[Span]:
    """Yield spans covering the escapes and their context, omitting long gaps without escapes."""
    escapes = merge(
        *(map(re.Match.span, pattern.finditer(text)) for _, pattern, _ in _ESCAPES)
    )
    start = gap_start = 0
    for gap_end, escape_end in chain(escapes, [(len(text), len(text))]):
        if gap_end - gap_start > 2 * CONTEXT_CHARACTERS:
            middle = text[gap_start + CONTEXT_CHARACTERS : gap_end - CONTEXT_CHARACTERS]
            skip_start = gap_start + CONTEXT_CHARACTERS + _CONTEXT.match(middle).end()
            skip_end = gap_end - CONTEXT_CHARACTERS - _CONTEXT.match(middle[::-1]).end()
            if skip_start < skip_end:
                if start < gap_start:
                    yield start, skip_start
                start = skip_end
        if gap_end < escape_end:
            gap_start = max(gap_start, escape_end)
    if start < gap_start:
        yield start, len(text)


def _unescape_layer(
    layer: Layer,
    excerpt: Span,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[re.Match], str],
) -> Layer:
    offset = excerpt[0]
    text = layer.text[slice(*excerpt)]
    # For each replacement: its decoded start, and its (decoded end, source start, source end).
    starts, edits = [0], [(0, 0, 0)]

    def replace_match(match: re.Match) -> str:
        decoded, (new_end, _, old_end) = decode(match), edits[-1]
        starts.append(new_end + match.start() - old_end)
        edits.append((starts[-1] + len(decoded), *match.span()))
        return decoded

    def get_source_span(position: int) -> Span:
        new_end, old_start, old_end = edits[bisect_right(starts, position) - 1]
        shifted = old_end + position - new_end
        return (old_start, old_end) if position < new_end else (shifted, shifted + 1)

    def to_parent(start: int, end: int) -> Span:
        return offset + get_source_span(start)[0], offset + get_source_span(end - 1)[1]

    return Layer(pattern.sub(replace_match, text), layer, encoding, to_parent)


def _decode_base64_layer(layer: Layer, run: re.Match, offset: int) -> Layer:
    encoded = run[1][offset:].translate(_URL_SAFE_TO_STANDARD)
    decoded = binascii.a2b_base64(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )

    def to_parent(start: int, end: int) -> Span:
        payload_start = run.start() + offset
        parent_end = (
            run.end() if end == len(decoded) else payload_start + (4 * end + 2) // 3
        )
        return payload_start + 4 * start // 3, parent_end

    return Layer(decoded.decode("latin-1"), layer, "base64", to_parent)


def _inflate(encoding: str, data: memoryview, max_length: int) -> Iterator[bytes]:
    """Yield decompressed chunks, stopping at corrupt data. Truncated streams yield ``b""`` last."""
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        if encoding == "zstd":
            reader = zstandard.ZstdDecompressor().stream_reader(data)
            while len(chunk := reader.read(max_length)) == max_length:
                yield chunk
            yield chunk
            # Any data after a complete frame either starts another frame or raises an error.
            if not reader.read(1):
                yield b""
            return
        if encoding == "bzip2":
            decompressor = bz2.BZ2Decompressor()
        elif encoding == "xz":
            decompressor = lzma.LZMADecompressor(memlimit=2**27)
        else:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        while not decompressor.eof and (
            chunk := decompressor.decompress(data, max_length)
        ):
            yield chunk
            data = getattr(decompressor, "unconsumed_tail", b"")
        if not decompressor.eof:
            yield b""


def _digest(text: str) -> int:
    return xxhash.xxh3_128_intdigest(text.encode("utf-8", "surrogatepass"))
