"""Fill-in-the-middle (FIM) transformation for training autoregressive models on infilling.

A text is split into prefix, middle and suffix, and the middle is moved to the end (Bavarian et al.,
"Efficient Training of Language Models to Fill in the Middle", 2022). Splits fall between units,
such as lines. A per-row regex with repetition counts captures all three parts in one match. The
quantifiers are possessive, so there is no backtracking and stack usage does not grow with the
number of units. The transformation runs entirely in the JVM and needs no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    when,
)

from wiredesk.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    null_to_empty,
)
from wiredesk.llm.frames import pack_row, unpack_row
from wiredesk.llm.text import readable

# Unit patterns. Matches must be non-empty and cover any text without gaps.
LINE = r"[^\n]*+\n|[^\n]++"
WORD = r"\S++\s*+|\s++"
CHARACTER = r"(?s:.)"

# Output forms: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_PARTS = ("prefix", "middle", "suffix")


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three parts. They must not overlap, so that texts can be restored."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        suffixes = (token[start:] for token in tokens for start in range(1, len(token)))
        if is_nested or any(
            token.startswith(suffix) for suffix, token in product(suffixes, tokens)
        ):
            raise ValueError(f"the sentinels {tokens} overlap")

    @property
    def pattern(self) -> str:
        """A regex that matches any sentinel token."""
        return "|".join(map(re.escape, astuple(self)))


def fill_in_middle(
    documents_df: DataFrame,
    unit: str = LINE,
    seed: int = 0,
    percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``text``, adding ``output``, its ``form`` and split metadata columns.

    The metadata is ``n_units``, ``prefix_chars`` and ``middle_chars``. The last two count code
    points and are null for the plain form. A text stays plain if it is null, empty or contains a
    sentinel. Equal split points produce an empty middle. Invalid UTF-8 is replaced with U+FFFD.

    Split points and form are derived from the SHA-256 of ``<seed>:<doc_id>``, with a null ID
    treated as empty, so results are deterministic across duplicate rows and task retries. Texts
    are never truncated. Other columns are preserved unless an added column has the same name, and
    empty input produces empty output.

    Args:
        unit: a regex such as ``LINE``, without capturing groups.
        percent: the percentage of texts to transform.
        spm_percent: the percentage of transformed texts that use suffix-prefix-middle order.
    """
    text = col("text")
    form = col("form")
    n_units = col("n_units")
    hash_key = concat(lit(f"{seed}:"), null_to_empty(col("doc_id").cast("string")))
    unit_counts_df = documents_df.select(
        pack_row(), readable("text").alias("text"), sha2(hash_key, 256).alias("digest")
    ).withColumn("n_units", regexp_count(text, lit(unit)).cast("long"))

    def sample_int(index: int, bound: Column | int) -> Column:
        return conv(substring("digest", 8 * index + 1, 8), 16, 10).cast("long") % bound

    splits = sample_int(0, n_units + 1), sample_int(1, n_units + 1)
    prefix_units = least(*splits)
    middle_units = greatest(*splits) - least(*splits)
    pattern = concat(
        lit(r"\A"),
        _capture_group(unit, prefix_units),
        _capture_group(unit, middle_units),
        lit("(?s)(.*+)"),
    )
    has_sentinel = greatest(*map(text.contains, astuple(sentinels)))
    skip_fim = (text == "") | has_sentinel | (sample_int(2, 100) >= percent)
    selected_form = (
        when(skip_fim, PLAIN).when(sample_int(3, 100) < spm_percent, SPM).otherwise(PSM)
    )
    fim_text = regexp_replace(text, pattern, _replacement_template(form, sentinels))
    result_df = (
        unit_counts_df.withColumn("form", selected_form)
        .withColumn("output", when(form == PLAIN, text).otherwise(fim_text))
        .withColumn("parts", extract_parts("output", form, sentinels))
    )
    lengths = {
        f"{part}_chars": length(f"parts.{part}").cast("long") for part in _PARTS[:2]
    }
    return unpack_row(result_df, "n_units", "form", "output", **lengths)


def extract_parts(
    output: ColumnOrName, form: ColumnOrName, sentinels: Sentinels = Sentinels()
) -> Column:
    """Extract ``prefix``, ``middle`` and ``suffix`` from a FIM output; null for the plain form."""
    form = as_column(form)

    def to_struct(parts: Column) -> Column:
        prefix = when(form == PSM, parts[1]).otherwise(parts[2])
        suffix = when(form == PSM, parts[2]).otherwise(parts[1])
        return struct(
            prefix.alias("prefix"), parts[3].alias("middle"), suffix.alias("suffix")
        )

    return when(
        form != PLAIN, evaluate_once(split(output, sentinels.pattern), to_struct)
    )


def restore_text(
    output: ColumnOrName, form: ColumnOrName, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a FIM output."""

    def concat_parts(parts: Column) -> Column:
        return concat(*(parts[name] for name in _PARTS))

    return coalesce(
        evaluate_once(extract_parts(output, form, sentinels), concat_parts), output
    )


def _capture_group(unit: str, count: Column) -> Column:
    return concat(lit(f"((?:{unit}){{"), count.cast("string"), lit("}+)"))


def _replacement_template(form: Column, sentinels: Sentinels) -> Column:
    """Build the regex replacement that places each captured part after its sentinel."""
    escaped_tokens = (
        re.sub(r"[\\$]", r"\\\g<0>", token) for token in astuple(sentinels)
    )
    prefix, suffix, middle = (
        f"{token}${group}" for token, group in zip(escaped_tokens, (1, 3, 2))
    )
    return when(form == PSM, prefix + suffix + middle).otherwise(
        suffix + prefix + middle
    )
