"""Rule-based URL filtering that falls back to a likelihood ratio of character language models.

One Markov model is trained on accepted URLs and one on rejected URLs. Each predicts a character
from the longest sufficiently frequent context, interpolated with shorter ones (Witten and Bell,
"The Zero-Frequency Problem", 1991). A URL's per-character log-likelihood ratio is calibrated to
a probability by a sigmoid fitted on held-out URLs (Platt, "Probabilistic Outputs for
Support Vector Machines", 1999).

The models are stored as a count table that grows with the corpus and is never collected to the
driver. An n-gram (column ``gram``) is a character together with its preceding context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    left,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    substr,
    unhex,
    when,
    zeroifnull,
)

from wiredesk.functions.columns import ColumnOrName, as_column, null, null_to_empty
from wiredesk.llm.frames import pack_row, unpack_row
from wiredesk.llm.sampling import is_held_out
from wiredesk.llm.text import lower_ascii, readable
from wiredesk.operators.joins import lookup_join
from wiredesk.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Maximum number of n-grams to broadcast: those with relative frequency above 1 / MAX_COMMON_GRAMS.
MAX_COMMON_GRAMS = 200_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
# Log ratios are summed as fixed-point integers so that results do not depend on row order.
_UNITS_PER_NAT = 10**9
_CALIBRATION_DIGITS = 3
_NEWTON_STEPS = 50
_MODEL_PARAMS = ("order", "min_context", "slope", "intercept")


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The two language models and their calibration.

    Attributes:
        counts: occurrences of each full-length ``gram`` in ``accepted`` and ``rejected`` URLs.
        order: maximum context length, in characters.
        min_context: minimum context count; a model backs off from less frequent contexts.
        slope, intercept: linear coefficients mapping ``log_ratio`` to the log odds of acceptance.
    """

    counts: DataFrame
    order: int
    min_context: int
    slope: float = 1.0
    intercept: float = 0.0

    def save(self, folder: str) -> None:
        """Save the model to a new folder. Unsaved models do not outlive their Spark application."""
        totals = self.counts.groupBy("gram").agg(
            *(F.sum(name).alias(name) for name in _CLASSES)
        )
        totals.write.parquet(f"{folder}/counts")
        # Write the settings last so that a partially saved model cannot be loaded.
        settings = (lit(getattr(self, name)).alias(name) for name in _MODEL_PARAMS)
        totals.sparkSession.range(1).select(*settings).write.parquet(
            f"{folder}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UrlModel:
        """Load a saved model. It gives a URL the same score in any later crawl."""
        settings = spark.read.parquet(f"{folder}/settings").first()
        return cls(spark.read.parquet(f"{folder}/counts"), **settings.asDict())

    def score(self, rows: DataFrame, url: ColumnOrName = "url") -> DataFrame:
        """Add ``log_ratio`` (nats per character, higher for accepted URLs) and ``block_score``.

        ``block_score`` is the probability of rejection. The full URL is scored with A-Z lowercased,
        and the end marker counts as a character. Null URLs are treated as empty. Duplicate rows and
        input columns are preserved, except that columns with either output name are overwritten.
        """
        texts = materialize(rows.select(_normalize_url(url)).distinct())
        keyed = rows.select(pack_row(), _digest(_normalize_url(url)))
        log_odds = self.slope * col("log_ratio") + self.intercept
        scored = lookup_join(keyed, self.log_ratios(texts), ["digest"], "inner")
        return unpack_row(scored, "log_ratio", block_score=1 / (1 + exp(log_odds)))

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Compute ``log_ratio``, keyed by ``digest``, for a table of distinct ``text`` values.

        Common n-grams use a broadcast join. Only rare ones are shuffled, which avoids hot keys.
        """
        ngrams = texts.select(_digest("text"), "text").select(
            "digest", _explode_ngrams(self.order)
        )
        weights = self._weigh(ngrams.groupBy("gram").agg(count("*").alias("uses")))
        (total_count,) = weights.agg(zeroifnull(F.sum("uses"))).first()
        common = broadcast(weights.where(col("uses") > total_count // MAX_COMMON_GRAMS))
        rare = ngrams.join(common, "gram", "left_anti").join(
            weights.hint("merge"), "gram"
        )
        mean_log_ratio = F.sum("weight") / count("*") / _UNITS_PER_NAT
        weighted = ngrams.join(common, "gram").unionByName(rare)
        return weighted.groupBy("digest").agg(mean_log_ratio.alias("log_ratio"))

    def _weigh(self, query_ngrams: DataFrame) -> DataFrame:
        """Add each n-gram's log probability ratio, interpolating from the lowest order upwards."""
        terms = self._shares(query_ngrams)
        length = F.length("gram")

        def interpolate(ngrams: DataFrame) -> DataFrame:
            interpolated = (
                col(f"{c}_own") + col(f"{c}_escape") * col(c) for c in _CLASSES
            )
            return ngrams.select("gram", "uses", *interpolated).toDF(
                "gram", "uses", *_CLASSES
            )

        uniform = dict.fromkeys(_CLASSES, col("uniform"))
        probs = interpolate(terms.where(length == 1).withColumns(uniform))
        for size in range(2, self.order + 2):
            higher_order = terms.where(length == size).withColumn(
                "ending", substr("gram", lit(2))
            )
            lower_order = probs.select(col("gram").alias("ending"), *_CLASSES)
            probs = interpolate(higher_order.join(lower_order, "ending"))
        weight = F.round(log(col("accepted") / col("rejected")) * _UNITS_PER_NAT)
        return materialize(
            probs.select("gram", "uses", weight.cast("long").alias("weight"))
        )

    def _shares(self, query_ngrams: DataFrame) -> DataFrame:
        """Compute the discounted and escape probabilities for every suffix of the query n-grams.

        Majority class counts are scaled down to the minority class size. Otherwise the majority
        model would reserve less mass for unseen n-grams, and every unfamiliar URL would be assigned
        to the minority class. A context has one row per following character, so the alphabet size
        bounds every window partition.
        """
        class_sizes = self.counts.agg(
            *(zeroifnull(F.sum(name)) for name in _CLASSES)
        ).first()
        suffixes = array(
            *(right("gram", lit(size + 1)) for size in range(self.order + 1))
        )
        suffix_counts = (
            query_ngrams.unionByName(self.counts, allowMissingColumns=True)
            .withColumn("gram", explode(suffixes))
            .groupBy("gram")
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in ("uses", *_CLASSES)))
            .withColumn("context", left("gram", F.length("gram") - 1))
        )
        context_window = Window.partitionBy("context")
        alphabet_size = count_if(greatest(*_CLASSES) > 0).over(context_window)
        terms = {"uniform": 1 / (alphabet_size + 1)}
        for name, size in zip(_CLASSES, class_sizes):
            scale = min(class_sizes) / max(size, 1)
            total = scale * F.sum(name).over(context_window)
            n_distinct = count_if(col(name) > 0).over(context_window)
            is_frequent = total >= max(self.min_context, 1)
            denominator = total + n_distinct
            terms[f"{name}_own"] = when(
                is_frequent, scale * col(name) / denominator
            ).otherwise(0.0)
            terms[f"{name}_escape"] = when(
                is_frequent, n_distinct / denominator
            ).otherwise(1.0)
        with_terms = suffix_counts.withColumns(terms).where(col("uses") > 0)
        return materialize(with_terms.select("gram", "uses", *terms))


def fit_url_model(
    rows: DataFrame,
    is_rejected: ColumnOrName,
    url: ColumnOrName = "url",
    order: int = 4,
    min_context: int = 10,
) -> UrlModel:
    """Fit both models on all rows with a non-null ``is_rejected`` label, and calibrate them.

    Examples are deduplicated by URL and label. The sigmoid is fitted on a 20% holdout, scored by
    models trained on the other 80%. If the holdout is missing a class, the model with the higher
    likelihood decides. If the whole dataset is missing a class, the two models are identical.
    """
    label = as_column(is_rejected).alias("is_rejected")
    examples = materialize(rows.select(_normalize_url(url), label).dropna().distinct())
    fold_counts = materialize(
        examples.withColumn("held_out", is_held_out("text"))
        .select("held_out", "is_rejected", _explode_ngrams(order))
        .groupBy("gram", "held_out")
        .agg(*_class_counts())
    )
    base_model = UrlModel(
        fold_counts.where("NOT held_out").drop("held_out"), order, min_context
    )
    held_out = examples.where(is_held_out("text"))
    ratios = base_model.log_ratios(held_out.select("text").distinct())
    # Log ratios grow at most logarithmically with the corpus size, which bounds the number of bins.
    histogram = (
        held_out.select(_digest("text"), "is_rejected")
        .join(ratios, "digest")
        .groupBy(F.round("log_ratio", _CALIBRATION_DIGITS))
        .agg(*_class_counts())
    )
    slope, intercept = _fit_sigmoid(
        *np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    return replace(
        base_model,
        counts=fold_counts.drop("held_out"),
        slope=slope,
        intercept=intercept,
    )


def apply_rules(
    rows: DataFrame, rules: Sequence[UrlRule], url: ColumnOrName = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and has A-Z lowercased. Host and path are empty if the URL
    is null or has no ``://``. Ties between equally long rules go to the one listed first.
    """
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = rows.select(
        pack_row(), lower_ascii(host).alias("host"), path.alias("path")
    )

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match = host_matches & col("path").startswith(rule.path)
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(*map(match_rule, longest_first), null("array<string>"))
    return unpack_row(parsed, "host", "path", rule=best_match[0], verdict=best_match[1])


def filter_urls(
    rows: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Assign each ``url`` its matching rule's ``verdict``, or else ``block`` above the threshold.

    The result has the columns of ``apply_rules`` and ``UrlModel.score``. A ``block_score`` equal
    to the threshold is allowed. If the model had no training examples for one of the classes, all
    URLs without a matching rule are allowed. Empty input produces empty output.

    Args:
        model: defaults to a model fitted on all URLs that match a rule.
    """
    with_rules = apply_rules(rows, rules)
    model = model or fit_url_model(with_rules, col("verdict") == BLOCK)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return model.score(with_rules).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def _normalize_url(url: ColumnOrName) -> Column:
    return lower_ascii(readable(url)).alias("text")


def _digest(text: ColumnOrName) -> Column:
    return unhex(left(sha2(text, 256), lit(32))).alias("digest")


def _explode_ngrams(order: int) -> Column:
    # Use a single regex pass; taking a substring at each position would take quadratic time.
    padded = concat(lit(_START * order), "text", lit(_END))
    ngram_pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _class_counts() -> list[Column]:
    is_rejected = col("is_rejected")
    return [
        count_if(~is_rejected).alias("accepted"),
        count_if(is_rejected).alias("rejected"),
    ]


def _fit_sigmoid(
    ratios: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> list[float]:
    """Fit the slope and intercept with Newton's method. Label smoothing keeps them finite."""
    if not (accepted.any() and rejected.any()):
        return [1.0, 0.0]
    bin_counts = accepted + rejected
    targets = accepted * (1 - 1 / (accepted.sum() + 2)) + rejected / (
        rejected.sum() + 2
    )
    features = np.column_stack([ratios, np.ones_like(ratios)])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (features.T * (bin_counts * probs * (1 - probs))) @ features
        coefs += np.linalg.lstsq(hessian, features.T @ (targets - bin_counts * probs))[
            0
        ]
    return coefs.tolist()
