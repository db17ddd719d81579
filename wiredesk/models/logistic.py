"""Logistic regression on log data, evaluated with a time-based train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, col, lit, log

from wiredesk.functions.columns import ColumnOrName, as_column
from wiredesk.sources.scratch import materialize

# Summation order varies across partitions; rounding hides floating-point noise between runs.
PROBABILITY_DIGITS = 6


@dataclass(frozen=True)
class Examples:
    """Dataset of IDs, a prediction time (``moment``), a ``features`` array and a boolean ``label``."""

    rows: DataFrame
    feature_count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        ids: Sequence[str],
        timestamp: Column,
        features: Sequence[Column],
        label: Column,
    ) -> Examples:
        """Build and materialize the examples, filling null features with 0."""
        values = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
        df = rows.select(
            *ids,
            timestamp.alias("moment"),
            array(*values).alias("features"),
            label.alias("label"),
        )
        return cls(materialize(df), len(features))

    def split_at(self, cutoff: datetime) -> tuple[Examples, Examples]:
        """Split into the examples before the UTC ``cutoff`` and those at or after it."""
        is_before = col("moment") < lit(cutoff.isoformat()).cast("timestamp_ntz")
        return (
            Examples(self.rows.where(is_before), self.feature_count),
            Examples(self.rows.where(~is_before), self.feature_count),
        )


def smoothed_log_odds(
    positives: ColumnOrName, trials: ColumnOrName, prior: float, strength: float
) -> Column:
    """Return the log odds of a positive, smoothed towards ``prior`` by ``strength`` pseudocounts."""
    positives = as_column(positives)
    trials = as_column(trials)
    return log(
        (positives + prior * strength) / (trials - positives + (1 - prior) * strength)
    )


def train(examples: Examples, path: str) -> None:
    """Fit a model and save it to a new directory.

    One all-zero example per class is added so that training succeeds even if the log is empty
    or contains only one class.
    """
    placeholders = examples.rows.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), examples.feature_count).alias("features"),
        (col("id") == 1).alias("label"),
    )
    train_df = examples.rows.select("features", "label").unionByName(placeholders)
    vectors = train_df.select(
        array_to_vector(col("features")).alias("vector"), col("label").cast("double")
    )
    LogisticRegression(featuresCol="vector", regParam=0.01, tol=1e-4).fit(vectors).save(
        path
    )


def score(examples: Examples, path: str) -> DataFrame:
    """Return each example's IDs, label and positive-class ``probability`` from the saved model."""
    vectors = examples.rows.withColumn("vector", array_to_vector(col("features")))
    probability = F.round(vector_to_array(col("probability"))[1], PROBABILITY_DIGITS)
    passthrough_cols = examples.rows.drop("moment", "features").columns
    scored = LogisticRegressionModel.load(path).transform(vectors)
    return scored.select(*passthrough_cols, probability.alias("probability"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability``, or None unless both classes are present."""
    counts = scored.groupBy(
        "probability", col("label").cast("double").alias("label")
    ).count()
    if scored.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count", numBins=0
    )
    return evaluator.evaluate(counts)
