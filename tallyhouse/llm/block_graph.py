"""Markup-based labels, features and graph edges for the text blocks of an HTML page."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

from tallyhouse.llm.html_blocks import (
    ARTICLE_TAGS,
    ARTICLE_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    TEXT_TAGS,
    Block,
    Element,
    Page,
)

FURNITURE, OUTSIDE_ARTICLE, UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(-2, 4)

MAX_TREE_DISTANCE = 8

# Initial weight of each block feature, also used as the fallback when there are no training examples.
PRIOR_WEIGHTS = {
    "bias": -2.5,
    "length": 1.0,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_headline": 4.0,
    "in_core": 3.5,
}


def label_blocks_by_markup(page: Page) -> list[int]:
    """Label each block from its markup. If an article is marked up, other non-boilerplate is ``OUTSIDE_ARTICLE``."""
    element_labels = {page.elements[0]: UNMARKED}
    for element in page.elements[1:]:
        parent_label = element_labels[element.parent]
        own_label = _label_element(element, parent_label, page.elements[0].prose)
        element_labels[element] = (
            FURNITURE
            if FURNITURE in (own_label, parent_label)
            else max(own_label, parent_label)
        )
    block_labels = [element_labels[block.element] for block in page.blocks]

    # Teasers often use article markup too, so a label must cover the headline or at least a quarter of the prose.
    prose_by_label = Counter()
    for block, label in zip(page.blocks, block_labels):
        prose_by_label[label] += math.inf if block.element.tag == "h1" else block.prose
    total_prose = sum(
        block.prose
        for block, label in zip(page.blocks, block_labels)
        if label != FURNITURE
    )
    best_label = max(
        (
            label
            for label in prose_by_label
            if label > UNMARKED and 4 * prose_by_label[label] >= total_prose
        ),
        default=UNMARKED,
    )
    return [
        label if label in (best_label, FURNITURE) else OUTSIDE_ARTICLE
        for label in block_labels
    ]


def _label_element(element: Element, parent_label: int, page_prose: float) -> int:
    boilerplate_hints = element.words & BOILERPLATE_WORDS | BOILERPLATE_TAGS & {
        element.tag
    }
    if boilerplate_hints:
        is_landmark = element.tag in BOILERPLATE_TAGS and element.tag != "form"
        is_likely_content = (
            element.tag in ARTICLE_TAGS or 2 * element.prose > page_prose
        )
        wraps_article = element.has_headline and is_likely_content and not is_landmark
        is_article_header = boilerplate_hints == {"header"} and (
            parent_label >= MAIN or bool(element.words & ARTICLE_WORDS - {"main"})
        )
        if not (wraps_article or is_article_header):
            return FURNITURE
    if element.tag in ARTICLE_TAGS:
        return ARTICLE if element.tag == "article" else MAIN
    return NAMED_CONTENT if element.words & ARTICLE_WORDS else UNMARKED


def extract_block_features(
    page: Page, block_labels: Sequence[int]
) -> list[tuple[float, ...]]:
    """Return one feature vector per block, with features in ``PRIOR_WEIGHTS`` order."""
    main_content = _find_main_content_elements(page, block_labels)
    return [
        (
            1.0,
            min(len(block.text) / 200, 1.0),
            block.link_share,
            block.text[-1] in ".!?。",
            block.element.tag in TEXT_TAGS,
            _is_headline(block, page),
            block.element in main_content,
        )
        for block in page.blocks
    ]


def _is_headline(block: Block, page: Page) -> bool:
    tag = block.element.tag
    return tag == "h1" or tag in ("h2", "h3") and block.text in page.title


def _find_main_content_elements(
    page: Page, block_labels: Sequence[int]
) -> set[Element]:
    """Return the container that directly holds the most prose, and its descendants. A headline doubles its score."""
    containers: dict[Element, Element] = {}
    for element in page.elements:
        containers[element] = (
            containers[element.container] if element.tag in TEXT_TAGS else element
        )
    scores, headline_containers = Counter(), set()
    for block, label in zip(page.blocks, block_labels):
        if label >= UNMARKED:
            scores[containers[block.element]] += block.prose
            if (
                block.element.tag not in TEXT_TAGS
                and block.element.prose == block.prose
            ):
                scores[block.element.container] += block.prose * 0.9
            if _is_headline(block, page):
                headline_containers.add(containers[block.element])
    main_content = (
        {
            max(
                scores,
                key=lambda container: scores[container]
                * (1 + (container in headline_containers)),
            )
        }
        if scores
        else set()
    )
    for element in page.elements:
        if element.parent in main_content:
            main_content.add(element)
    return main_content


def build_block_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield (source index, target index, weight) edges, with weights of at most 1.

    Edges between adjacent blocks decay with DOM distance. Each block also links to its previous sibling if their
    tags match.
    """
    last_child: dict[Element, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, 0.5 ** max(
                _tree_distance(blocks[index - 1].element, block.element) - 2, 0
            )
        container = block.element.container
        if (
            container in last_child
            and blocks[last_child[container]].element.tag == block.element.tag
        ):
            yield last_child[container], index, 0.5
        last_child[container] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the DOM tree distance between two elements, capped at ``MAX_TREE_DISTANCE``."""
    for distance in range(MAX_TREE_DISTANCE):
        if left is right:
            return distance
        left, right = (
            (left.container, right)
            if left.depth >= right.depth
            else (left, right.container)
        )
    return MAX_TREE_DISTANCE
