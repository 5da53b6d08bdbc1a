"""Extract the main text of web pages by labelling text blocks with a minimum cut.

A classifier computes each block's log-odds of being content, which become its source or sink edge capacity.
Smoothness edges connect blocks that are adjacent or close in the element tree. The minimum cut then separates content
from boilerplate, so a short line between two paragraphs is kept and a sentence surrounded by menus is dropped.

The classifier is weakly supervised and needs no manual labels: pages with explicit article markup provide the
training data for classifying pages without it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.attention import sigmoid
from tallyhouse.llm.block_graph import (
    ARTICLE,
    FURNITURE,
    MAIN,
    NAMED_CONTENT,
    OUTSIDE_ARTICLE,
    PRIOR_WEIGHTS,
    UNMARKED,
    extract_block_features,
    label_blocks_by_markup,
    build_block_edges,
)
from tallyhouse.llm.columns import apply_text_udf
from tallyhouse.llm.html_blocks import Page
from tallyhouse.llm.min_cut import minimum_cut
from tallyhouse.llm.sampling import bounded_sample

# Log-odds added for each markup label. Classifier logits are clipped so they cannot override unambiguous markup.
MARKUP_LOGITS = {
    FURNITURE: -10.0,
    OUTSIDE_ARTICLE: -3.5,
    UNMARKED: 0.0,
    NAMED_CONTENT: 1.0,
    MAIN: 2.0,
    ARTICLE: 6.0,
}
MAX_CLASSIFIER_LOGIT = 4.0
CAPACITY_SCALE = 100
TRAINING_ITERATIONS = 25


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the main text from HTML pages.

    ``weights`` are the coefficients of the logistic block classifier. ``smoothness`` is the penalty for assigning
    different labels to neighbouring blocks.
    """

    weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
    smoothness: float = 1.5

    def fit(
        self,
        pages: DataFrame,
        max_pages: int = 1000,
        max_blocks: int = 50_000,
        l2_penalty: float = 0.1,
    ) -> MainTextExtractor:
        """Train on a hash sample of (page_id, html) rows, using labels derived from the markup.

        At most ``max_blocks`` blocks are collected to the driver. ``l2_penalty`` regularises towards the current
        weights. The weights are unchanged if the sample does not contain both classes.
        """
        return_type = "array<struct<label: boolean, features: array<double>>>"
        sample_df = bounded_sample(
            pages.select("page_id", "html"), "page_id", max_pages
        )
        blocks = sorted(
            sample_df.select(
                F.inline(apply_text_udf(_extract_labelled_blocks, "html", return_type))
            ).take(max_blocks)
        )
        if len({block.label for block in blocks}) < 2:
            return self
        labels, features = (np.array(column, float) for column in zip(*blocks))
        prior_weights = weights = np.array(self.weights)
        for _ in range(TRAINING_ITERATIONS):
            probabilities = sigmoid(features @ weights)
            gradient = features.T @ (probabilities - labels) / len(
                features
            ) + l2_penalty * (weights - prior_weights)
            hessian_bound = features.T @ features / (
                4 * len(features)
            ) + l2_penalty * np.eye(len(weights))
            weights = weights - np.linalg.solve(hessian_bound, gradient)
        return replace(self, weights=tuple(weights.round(6).tolist()))

    def main_text(self, html: Column | str = "html") -> Column:
        """Return each page's content blocks joined by spaces, or an empty string if it is null or has no content.

        Blocks tied between content and boilerplate are dropped. The function is row-wise, so it preserves duplicate
        rows and other columns, and accepts empty DataFrames.
        """
        return apply_text_udf(self.extract, html, "string")

    def extract(self, html: bytes) -> str:
        page = Page(html.decode(errors="replace"))
        if not page.blocks:
            return ""
        markup_labels = label_blocks_by_markup(page)
        classifier_logits = np.clip(
            np.array(extract_block_features(page, markup_labels), float) @ self.weights,
            -MAX_CLASSIFIER_LOGIT,
            MAX_CLASSIFIER_LOGIT,
        )
        markup_logits = np.array([MARKUP_LOGITS[label] for label in markup_labels])
        # Discount positive logits by link density: article markup is weaker evidence for links than for body text.
        markup_logits = np.minimum(
            markup_logits,
            markup_logits * [1 - block.link_share / 2 for block in page.blocks],
        )
        terminal_capacities = (
            np.rint(CAPACITY_SCALE * (classifier_logits + markup_logits))
            .astype(int)
            .tolist()
        )
        edges = [
            (a, b, round(CAPACITY_SCALE * self.smoothness * weight))
            for a, b, weight in build_block_edges(page.blocks)
        ]
        return " ".join(
            block.text
            for block in compress(page.blocks, minimum_cut(terminal_capacities, edges))
        )


def _extract_labelled_blocks(html: bytes) -> list[tuple[bool, list[float]]]:
    """Return (label, features) for blocks with unambiguous markup, computing features as if they were unmarked."""
    page = Page(html.decode(errors="replace"))
    markup_labels = label_blocks_by_markup(page)
    features = extract_block_features(page, [UNMARKED] * len(markup_labels))
    return [
        (label == ARTICLE, [*map(float, row)])
        for label, row in zip(markup_labels, features)
        if label in (ARTICLE, FURNITURE)
    ]
