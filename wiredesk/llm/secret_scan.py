"""Detect credentials in text, including inside nested URL, Unicode, base64 and compression layers.

Each text is scanned independently, without a shuffle. Decoding is handled by ``kernels.layers``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

from wiredesk.functions.columns import ColumnOrName
from wiredesk.llm.kernels.layers import decode_layers
from wiredesk.llm.text import MEGABYTE, map_texts


class Rule(NamedTuple):
    """Detection rule for one kind of secret.

    Reports the leftmost non-overlapping matches whose ``group`` is at least ``min_length`` long.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        group=2,
        min_length=8,
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]{12,}")),
    Rule("hex", re.compile("[0-9a-f]{32,}")),
)
UNDECODED = "undecoded"
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"
)


def find_secrets(
    text: ColumnOrName = "text",
    rules: Sequence[Rule] = RULES,
    max_decoded: int = 32 * MEGABYTE,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``encodings`` of each secret in the full text.

    Spans are end-exclusive code point offsets into the input and cover the secret's encoded form.
    ``encodings`` lists the encoding layers, outermost first, and is empty for a plaintext secret.
    Findings are sorted by start, rule and end, and deduplicated by keeping the one with the fewest
    layers. A null or empty text has no findings. Rows are scanned independently, so duplicate rows
    get the same findings, and empty input produces empty output.

    Args:
        rules: detection rules to apply. The context around an escape sequence is 512 characters
            plus 8 words of any length on each side. The default rules match at most three words.
        max_decoded: guards against decompression bombs by limiting memory, but not run time.
            Streams of any length are fully scanned in blocks. A single word, run of escapes or
            nested stream longer than this limit plus 8 times the input length is scanned but not
            decoded further, and its stream is also reported as ``undecoded``.
    """

    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        return [
            _scan(text, rules, max_decoded + 8 * len(text))
            for text in texts.to_pylist()
        ]

    return map_texts(scan_batch, _FINDINGS_SCHEMA, text)


def format_spans(findings: ColumnOrName) -> Column:
    """Format findings as a comma-separated string of ``kind:start:end`` entries."""
    spans = transform(
        findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return array_join(spans, ",")


def _scan(text: str, rules: Sequence[Rule], allowance: int) -> list[tuple]:
    kinds = [*(rule.kind for rule in rules), UNDECODED]
    findings: dict[tuple[int, int, int], tuple[str, ...]] = {}
    for layer, is_decoded in decode_layers(text, allowance):
        spans = [
            (rule_idx, match.span())
            for rule_idx, rule in enumerate(rules)
            for match in rule.pattern.finditer(layer.text)
            if len(match[rule.group]) >= rule.min_length
        ]
        if not is_decoded:
            spans.append((len(rules), (0, len(layer.text))))
        for rule_idx, span in spans:
            start, end, encodings = layer.locate(*span)
            dedup_key = start, rule_idx, end
            findings[dedup_key] = min(
                findings.get(dedup_key, encodings), encodings, key=len
            )
    ordered = sorted(findings.items())
    return [
        (kinds[rule_idx], start, end, layers)
        for (start, rule_idx, end), layers in ordered
    ]
