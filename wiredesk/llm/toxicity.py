"""Toxicity scoring with a recurrent network applied to every window of a text.

The network is trained on a bounded sample and broadcast (a fixed 17 MB). Scoring is map-only and
needs no shuffle. See ``kernels.toxicity_network`` for the architecture.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wiredesk.functions.columns import ColumnOrName
from wiredesk.llm.kernels import toxicity_network
from wiredesk.llm.sampling import SampleLimits, training_sample
from wiredesk.llm.text import MEGABYTE, map_texts

THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. ``weights`` is None unless training saw both toxic and clean words."""

    weights: Broadcast | None

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the maximum toxicity probability (0 to 1) over all windows of the text.

        Null texts and texts without words score 0. If there are no weights, all texts score 0.
        """
        weights = self.weights
        score = toxicity_network.score
        if weights is None:
            return lit(0.0)
        return map_texts(
            lambda texts: score(weights.value, texts), "double", text, 4 * MEGABYTE
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(rows=4000),
    hidden_size: int = 8,
    steps: int = 120,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Args:
        sample_limits: size limits for the training sample, which is class-balanced where possible.
            Null labels and documents without a label or text are excluded. Duplicate labels count
            once, and a document with both labels is an example of both classes.
        hidden_size: size of the network's hidden state in each direction.
        steps: number of gradient steps.
    """
    texts = documents.select("doc_id", "text")
    labels = labels.select("doc_id", col("toxic").cast("boolean"))
    examples = training_sample(
        texts, labels.join(texts, "doc_id", "left_semi"), sample_limits, seed
    )
    is_toxic = examples["label"].to_numpy().astype(bool)
    weights = toxicity_network.train(
        examples["text"].combine_chunks(), is_toxic, hidden_size, steps, seed
    )
    return ToxicityModel(
        weights and documents.sparkSession.sparkContext.broadcast(weights)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each ``text`` independently and keep rows below the threshold, with all columns."""
    return documents.where(model.score("text") < threshold)
