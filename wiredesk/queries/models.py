"""Training and scoring. Each run saves its model under ``model`` and its metrics to ``METRICS``."""

from __future__ import annotations

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiredesk.models import logistic, subjects
from wiredesk.models.feed_changes import build_poll_examples
from wiredesk.models.request_failures import build_request_examples
from wiredesk.operators.replies import join_first_attempts
from wiredesk.operators.stories import filter_stories_with_guid
from wiredesk.plans.arrivals import Arrivals
from wiredesk.plans.ingest import Ingest
from wiredesk.sources.scratch import materialize
from wiredesk.sources.store import TableStore, Table
from wiredesk.sources.tables import InputTables

METRICS = Table("metrics")

# Default train/test split time. Models are trained on events before it.
DEFAULT_CUTOFF = datetime(2025, 3, 13)

log = logging.getLogger(__name__)


def subject_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on wire stories and predict the main subject of unlabelled and held-out stories."""
    store = TableStore.at(spark, output_dir)
    arrivals = Arrivals(
        InputTables(spark, data_dir), ["subjects", "post_title", "content"]
    )
    stories = materialize(
        subjects.extract_labelled_words(filter_stories_with_guid(arrivals.readable()))
    )
    path = _new_model_path(store)
    subjects.train(stories.where(subjects.is_training_example()), path)
    predictions = materialize(
        subjects.predict(stories.where(~subjects.is_training_example()), path)
    )
    _write_metric(store, path, "held_out_accuracy", subjects.accuracy(predictions))
    return predictions


def feed_change_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability of a feed change for each poll at or after ``cutoff``."""
    examples = build_poll_examples(
        Ingest.of_all(InputTables(spark, data_dir)).gated_polls
    )
    scored = _train_and_score(examples, cutoff, TableStore.at(spark, output_dir))
    return scored.withColumnsRenamed(
        {"label": "changed", "probability": "change_probability"}
    )


def request_failure_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the first-attempt rejection probability for each request at or after ``cutoff``."""
    inputs = InputTables(spark, data_dir)
    attempts = join_first_attempts(inputs.site_requests, inputs.site_replies)
    examples = build_request_examples(attempts, inputs.subscribers)
    scored = _train_and_score(examples, cutoff, TableStore.at(spark, output_dir))
    return scored.withColumnsRenamed(
        {"label": "failed", "probability": "failure_probability"}
    )


def _train_and_score(
    examples: logistic.Examples, cutoff: datetime, store: TableStore
) -> DataFrame:
    train_set, test_set = examples.split_at(cutoff)
    path = _new_model_path(store)
    logistic.train(train_set, path)
    scored = logistic.score(test_set, path)
    _write_metric(store, path, "area_under_roc", logistic.area_under_roc(scored))
    return scored


def _new_model_path(store: TableStore) -> str:
    return (store.output / "model" / uuid4().hex).path


def _write_metric(
    store: TableStore, model_path: str, metric: str, value: float | None
) -> None:
    log.info("%s of %s: %s", metric, model_path, value)
    metric_df = store.spark.range(1, numPartitions=1).select(
        lit(model_path).alias("model"),
        lit(metric).alias("metric"),
        lit(value).cast("double").alias("value"),
    )
    store.commit({METRICS: metric_df})
