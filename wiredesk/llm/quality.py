"""Quality filtering by the n-gram likelihood ratio between trusted text and the full corpus.

Unigrams and bigrams are hashed into a fixed number of buckets, and each distribution is modelled as
a multinomial over them (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). Fitting is a single aggregation over all documents and scoring is map-only. Only built-in
Spark functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    ln,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wiredesk.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    null_to_empty,
)
from wiredesk.llm.frames import pack_row, unpack_row
from wiredesk.llm.text import WORD, split_words

BUCKET_BITS = 15
MIN_LOG_RATIO = -0.1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

_REPEAT_WINDOW = 3
_NGRAMS_PER_WORD = 2
# Log ratios are stored as integer multiples of this value so that sums are order-independent.
_RESOLUTION = 1e-4


@dataclass(frozen=True)
class NgramRatios:
    """Per-bucket log ratios of trusted-text probability to corpus probability."""

    log_ratios: list[int]

    def mean_log_ratio(self, words: Column) -> Column:
        """Return the log-likelihood ratio of a word array in nats per n-gram, or 0 if empty."""
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<bigint>")
        hashes = concat(
            transform(words, lambda word: F.hash(word)),
            zip_with(words, _skip_first(words, 1), _bigram_hash),
        )
        total = aggregate(
            hashes,
            lit(0).cast("long"),
            lambda acc, h: acc + get(lookup, h.bitwiseAND(len(self.log_ratios) - 1)),
        )
        return total * _RESOLUTION / greatest(_NGRAMS_PER_WORD * size(words), lit(1))


def fit_ngram_ratios(
    corpus: DataFrame,
    is_trusted: ColumnOrName,
    bucket_bits: int = BUCKET_BITS,
    pseudo_count: float = 8.0,
) -> NgramRatios:
    """Fit log ratios from the ``text`` n-gram counts of ``is_trusted`` rows versus all rows.

    Smoothing adds ``pseudo_count`` to each bucket's trusted count and a proportional amount to its
    corpus count, so rare n-grams are neutral. If no trusted row has words, all n-grams are neutral.
    """
    n_buckets = 2**bucket_bits
    trusted_flag = as_column(is_trusted).alias("is_trusted")
    texts = corpus.select(trusted_flag, split_words("text").alias("words"))
    hashes = array(
        F.hash("word"), _bigram_hash(col("word"), get("words", col("index") + 1))
    )
    counts = (
        # Use posexplode_outer: with posexplode, Spark splits each text again to check for words.
        texts.select("*", posexplode_outer("words").alias("index", "word"))
        .where(isnotnull("word"))
        .select("is_trusted", explode(hashes).alias("hash"))
        .groupBy(col("hash").bitwiseAND(n_buckets - 1).alias("bucket"))
        .agg(count_if("is_trusted").alias("trusted"), F.count("*").alias("raw"))
    )
    stats = counts.agg(
        collect_list(struct("*")).alias("counts"),
        try_divide(F.sum("trusted"), F.sum("raw")).alias("share"),
    ).select(inline("counts"), "share")
    expected = col("raw") * col("share")
    log_ratio = ln((col("trusted") + pseudo_count) / (expected + pseudo_count))
    ratios = dict(
        stats.select("bucket", F.round(log_ratio / _RESOLUTION).cast("int")).collect()
    )
    return NgramRatios([ratios.get(bucket, 0) for bucket in range(n_buckets)])


def score_quality(
    documents: DataFrame, ratios: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Score each row's full ``text`` independently, adding or replacing the following columns.

    - ``n_words``, ``word_chars`` and ``n_symbols``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    - ``log_ratio``: the length-normalised log-likelihood ratio.
    - ``base_failed``: the text is too short or too repetitive for the ratio to be reliable.
    - ``kept``: ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``.

    A null text is treated as empty: all metrics are 0 and it is not kept. Duplicate rows are
    preserved and get the same metrics, and empty input produces empty output.
    """
    text = null_to_empty("text")

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(*count_cols, ratios.mean_log_ratio(words).alias("log_ratio"))

    # Expand the struct with a generator to block predicate pushdown, which would recompute metrics.
    scored = documents.select(
        pack_row(), inline(transform(array(split_words(text)), compute_metrics))
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    passed = ~failed & (col("log_ratio") >= min_log_ratio)
    return unpack_row(scored, *scored.columns[1:], base_failed=failed, kept=passed)


def _bigram_hash(word: Column, following: Column) -> Column:
    """Hash a bigram. For the last word, ``following`` is null and is hashed as an empty string."""
    return F.hash(word, null_to_empty(following))


def _skip_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return evaluate_once(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, prefiltering by hash before comparing the exact words."""
    shift = 32

    def hash_windows(next_words: Column) -> Column:
        """Encode each window as a long: hash in the high 32 bits, start index in the low 32."""
        return transform(
            _skip_first(words, 2),
            lambda last_word, start: shiftleft(
                xxhash64(get(words, start), get(next_words, start), last_word), shift
            ).bitwiseOR(start),
        )

    def decode_window(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**shift - 1).cast("int")
        positions = sequence(start, start + _REPEAT_WINDOW - 1).alias("places")
        return struct(
            F.slice(words, start + 1, _REPEAT_WINDOW).alias("words"), positions
        )

    hashes = evaluate_once(_skip_first(words, 1), hash_windows)
    candidates = array_distinct(
        _filter_duplicate_keys(hashes, lambda h: shiftright(h, shift))
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, decode_window), lambda w: w["words"]
    )
    return size(array_distinct(flatten(repeated["places"])))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return values with a duplicate key, each once or twice. Values must sort by that key."""

    def match_adjacent(sorted_values: Column) -> Column:
        return zip_with(
            sorted_values,
            _skip_first(sorted_values, 1),
            lambda left, right: when(key(left) == key(right), array(left, right)),
        )

    return flatten(array_compact(evaluate_once(sort_array(values), match_adjacent)))
