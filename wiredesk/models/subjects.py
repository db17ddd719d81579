"""Multinomial naive Bayes classifier that predicts a story's main subject from its words.

The model is stored as two tables, so the vocabulary and subjects need not fit in one process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    when,
)

from wiredesk.functions.columns import null
from wiredesk.operators.joins import last_per_key, lookup_join

# Additive smoothing pseudocount for every (word, subject) pair.
SMOOTHING = 0.5

# Stories whose key hash starts with one of these hex digits form the 25% holdout set.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


def extract_labelled_words(stories: DataFrame) -> DataFrame:
    """Return the distinct ``words`` and nullable ``true_subject`` of each story's latest version."""
    text = regexp_replace(
        concat_ws(" ", "post_title", "content"), r"</?[A-Za-z][^<>]*+>", " "
    )
    columns = ["content_key", "arrival_id", "subjects", "post_title", "content"]
    return last_per_key(
        stories.select(*columns), ["content_key"], ["arrival_id"]
    ).select(
        "content_key",
        nullif(get("subjects", 0), lit("")).alias("true_subject"),
        array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)).alias(
            "words"
        ),
    )


def is_training_example() -> Column:
    """Check that a story is labelled and not held out, using a deterministic split by key hash."""
    is_held_out = substring(md5("content_key"), 1, 1).isin(*HELD_OUT_DIGITS)
    return isnotnull("true_subject") & ~is_held_out


def train(stories: DataFrame, path: str) -> None:
    """Train on the output of ``extract_labelled_words`` and save the model to a new directory.

    A subject's score is its ``prior``, plus ``unseen`` for each in-vocabulary word in the story,
    plus the ``lift`` of each word observed with that subject. Only observed pairs need storing.
    """
    subject = col("true_subject").alias("subject")
    grouped = stories.select(subject, explode("words").alias("word")).groupBy(
        "word", "subject"
    )
    lifts = grouped.agg(log1p(count("*") / SMOOTHING).alias("lift"))
    lifts.select("word", "subject", _to_fixed_point("lift")).write.parquet(
        f"{path}/words"
    )

    saved_lifts = stories.sparkSession.read.parquet(f"{path}/words")
    vocab_size = saved_lifts.select("word").distinct().count()
    smoothed_total = F.sum(size("words")) + SMOOTHING * max(vocab_size, 1)
    subjects = stories.groupBy(subject).agg(
        log(count("*")).alias("prior"), log(SMOOTHING / smoothed_total).alias("unseen")
    )
    subjects.select(
        "subject", _to_fixed_point("prior"), _to_fixed_point("unseen")
    ).write.parquet(f"{path}/subjects")


def predict(stories: DataFrame, path: str) -> DataFrame:
    """Replace ``words`` with the saved model's ``predicted_subject``.

    Only subjects that share a word with the story are candidates. If there are none, the
    prediction falls back to the most common subject.
    """
    read_parquet = stories.sparkSession.read.parquet
    lifts = read_parquet(f"{path}/words")
    subjects = read_parquet(f"{path}/subjects")
    # Aggregate to one row per word, so a common word is a skewed lookup, not a many-to-many join.
    # A sentinel with a null subject counts the story's in-vocabulary words in the same pass.
    sentinel = struct(null().alias("subject"), lit(1).cast("long").alias("lift"))
    lifts_by_word = lifts.groupBy("word").agg(
        array_append(collect_list(struct("subject", "lift")), sentinel).alias("lifts")
    )
    words = stories.select("content_key", explode("words").alias("word"))
    known_word_count = F.max(when(isnull("subject"), col("lift")))
    score = col("prior") + col("known") * col("unseen") + col("lift")
    predictions = (
        lookup_join(words, lifts_by_word, ["word"], "inner")
        .select("content_key", inline("lifts"))
        .groupBy("content_key", "subject")
        .agg(F.sum("lift").alias("lift"))
        .withColumn("known", known_word_count.over(Window.partitionBy("content_key")))
        .join(subjects, "subject")
        .groupBy("content_key")
        .agg(max_by("subject", struct(score, "subject")).alias("predicted_subject"))
    )
    most_common = subjects.agg(max_by("subject", struct("prior", "subject"))).scalar()
    return (
        stories.drop("words")
        .join(predictions, "content_key", "left")
        .withColumn("predicted_subject", coalesce("predicted_subject", most_common))
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled stories classified correctly, or None if none is labelled."""
    is_correct = col("predicted_subject") == col("true_subject")
    return predictions.agg(avg(is_correct.cast("double"))).first()[0]


def _to_fixed_point(weight_col: str) -> Column:
    """Convert a weight to integer millionths so that sums do not depend on summation order."""
    return F.round(col(weight_col) * 1_000_000).cast("long").alias(weight_col)
