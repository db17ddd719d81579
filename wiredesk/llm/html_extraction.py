"""Extract the main text of web pages by classifying blocks with a recurrent network.

The network is trained on a bounded sample of the input pages, with labels derived from their
markup (``kernels.layouts``). Its few thousand weights are serialized in the task closure, and
extraction is a map over the pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wiredesk.functions.columns import ColumnOrName
from wiredesk.llm.kernels import block_network
from wiredesk.llm.kernels.blocks import parse_blocks
from wiredesk.llm.kernels.layouts import (
    LabelledPage,
    generate_filler_texts,
    label_by_markup,
    generate_synthetic_page,
)
from wiredesk.llm.kernels.recurrent import Weights
from wiredesk.llm.sampling import SampleLimits, unlabelled_sample
from wiredesk.llm.text import MEGABYTE, map_texts


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies blocks as main text or boilerplate."""

    weights: Weights

    def main_text(self, html: ColumnOrName = "html") -> Column:
        """Return the article's blocks in page order, joined by blank lines.

        Character references are decoded and whitespace within a block is collapsed. Malformed
        markup is parsed on a best-effort basis, and pages are never truncated. Blocks with a
        probability of exactly 0.5 are excluded. Null pages and pages without an article return an
        empty string. Rows are processed independently, so duplicates get the same text.
        """
        weights = self.weights
        classify = block_network.classify

        def extract_batch(pages: pa.Array) -> list[str]:
            blocks = [parse_blocks(page) for page in pages.to_pylist()]
            return [
                "\n\n".join(block.text for block in compress(page, is_main))
                for page, is_main in zip(blocks, classify(weights, blocks))
            ]

        return map_texts(extract_batch, "string", html, MEGABYTE)


def fit_block_labeller(
    pages_df: DataFrame,
    sample_limits: SampleLimits = SampleLimits(rows=500, text_bytes=8 * MEGABYTE),
    num_synthetic_pages: int = 2000,
    hidden_size: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> BlockLabeller:
    """Train a block classifier on the ``html`` column, sampling pages by ``page_id``.

    If the sample is empty or has no article text, synthetic pages use generated filler text.

    Args:
        sample_limits: size limits for the training sample.
        num_synthetic_pages: the number of random-layout pages to generate from the sampled texts.
        hidden_size: the size of the hidden state in each direction.
        steps: the number of gradient steps.
    """
    sampled_pages = map(
        parse_blocks,
        unlabelled_sample(pages_df.select("page_id", "html"), sample_limits, seed),
    )
    labelled_pages = [
        (blocks, label_by_markup(blocks)) for blocks in sampled_pages if blocks
    ]
    rng = Random(seed)
    article_texts = _get_texts_with_label(
        labelled_pages, True
    ) or generate_filler_texts(rng)
    boilerplate_texts = _get_texts_with_label(labelled_pages, False) or article_texts
    synthetic_pages = (
        generate_synthetic_page(article_texts, boilerplate_texts, rng)
        for _ in range(num_synthetic_pages)
    )
    labelled_pages += [(blocks, labels) for blocks, labels in synthetic_pages if blocks]
    return BlockLabeller(block_network.train(labelled_pages, hidden_size, steps, seed))


def _get_texts_with_label(pages: list[LabelledPage], target_label: bool) -> list[str]:
    return [
        block.text
        for page in pages
        for block, label in zip(*page)
        if label == target_label
    ]
