"""Language identification using a recurrent network that labels every byte of a text.

The network is trained on a bounded sample. Its few thousand weights are serialized with each task,
so prediction is a map-only operation. See ``kernels.language_network`` for the architecture.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    create_map,
    element_at,
    get,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from wiredesk.functions.columns import ColumnOrName, evaluate_once, null_to_empty
from wiredesk.llm.kernels import language_network
from wiredesk.llm.kernels.recurrent import Weights
from wiredesk.llm.sampling import SampleLimits, training_sample
from wiredesk.llm.text import map_texts

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels, in ascending order."""

    languages: list[str]
    weights: Weights

    def predict(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of the top ``language``, its ``score`` and all ``probabilities``.

        Probabilities are averaged over all bytes, so for mixed-language text they approximate each
        language's share. Ties go to the first language. If the text is null or has no letters, or
        the model has no languages, the result is ``und`` with score 0 and no probabilities. The
        prediction depends only on the text, so duplicate texts get the same result regardless of
        their other columns.
        """
        undetermined = _prediction_struct(lit(UNDETERMINED), lit(0.0), create_map())
        if not self.languages:
            return undetermined
        weights = self.weights
        predict_probs = language_network.predict_mean_probabilities
        languages = lit(self.languages)

        def build_prediction(probs: Column) -> Column:
            max_prob = array_max(probs)
            language = element_at(
                languages, array_position(probs, max_prob).cast("int")
            )
            return _prediction_struct(
                language, max_prob, map_from_arrays(languages, probs)
            )

        probs = map_texts(
            lambda texts: predict_probs(weights, texts).tolist(), "array<double>", text
        )
        has_letter = null_to_empty(text).rlike(r"\p{L}")
        return when(has_letter, evaluate_once(probs, build_prediction)).otherwise(
            undetermined
        )

    def label_bytes(self, text: ColumnOrName = "text") -> Column:
        """Predict the language of each UTF-8 byte, showing where a text switches language.

        Returns an empty array if the text is null or the model has no languages.
        """
        if not self.languages:
            return array().cast("array<string>")
        weights = self.weights
        predict_labels = language_network.predict_byte_labels
        languages = lit(self.languages)
        class_ids = map_texts(
            lambda texts: predict_labels(weights, texts), "array<bigint>", text
        )
        return transform(class_ids, lambda index: get(languages, index))


def fit_language_model(
    documents: DataFrame,
    sample_limits: SampleLimits = SampleLimits(rows=2000),
    units: int = 6,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns, sampling by ``doc_id``.

    Args:
        sample_limits: size limits for the training sample, which is balanced across languages
            where there is enough data. Documents without a language or text are excluded.
        units: the hidden state size in each direction. The default suits a handful of languages;
            prediction time grows roughly linearly with it.
        steps: the number of gradient steps.
    """
    sample = training_sample(
        documents.select("doc_id", "text"),
        documents.select("doc_id", "lang"),
        sample_limits,
        seed,
    )
    if not sample.num_rows:
        return LanguageModel([], {})
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    weights = language_network.train(
        texts, class_ids, len(languages), units, steps, seed
    )
    return LanguageModel(languages.tolist(), weights)


def _prediction_struct(
    language: Column, score: Column, probabilities: Column
) -> Column:
    return struct(
        language.alias("language"),
        score.alias("score"),
        probabilities.cast("map<string, double>").alias("probabilities"),
    )
