"""Text and DOM structure features for classifying the blocks of a web page."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

from tickerloom.llm.page_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    PARAGRAPH_TAGS,
    Block,
    Element,
)

SENTENCE_ENDS = tuple('.!?…。！？"”»')
# Score multiplier for a candidate content container that includes the page title.
TITLE_BONUS = 1.5


class BlockFeatures(NamedTuple):
    """Feature vector for one block.

    `length` is the log2 text length relative to 32 characters, and `links` is the link density. The rest are flags.
    `densest` marks blocks in the container with the most text of its own. The last three come from explicit markup:
    the block is inside the article, is outside it on a page that has one, or is boilerplate (`furniture`).
    """

    constant: float
    length: float
    links: float
    sentence: float
    paragraph: float
    heading: float
    title: float
    densest: float
    in_article: float
    outside_article: float
    furniture: float


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> list[BlockFeatures]:
    """Return the features of each block, in time linear in the page size."""
    titles = [block.element for block in blocks if block.element.tag == "h1"]
    boilerplate = _find_boilerplate(elements, blocks, titles)
    headers = _collect_subtrees(elements, lambda element: element.cue == HEADER)
    body_blocks = [
        block
        for block in blocks
        if block.element not in boilerplate and block.element not in headers
    ]
    title_counts = _sum_by_subtree(
        elements, ((title, 1) for title in titles if title not in boilerplate)
    )
    article = _find_article_element(elements, body_blocks, title_counts)
    densest = _find_densest_container(elements, body_blocks, title_counts)
    in_article = _collect_subtrees(elements, lambda element: element is article)
    in_densest = _collect_subtrees(elements, lambda element: element is densest)
    in_main_content = in_article if article or densest is elements[0] else in_densest

    def build_features(block: Block) -> BlockFeatures:
        element = block.element
        is_heading = block.element.tag in HEADING_TAGS
        return BlockFeatures(
            constant=1,
            length=min(math.log2(1 + len(block.text)), 10) - 5,
            links=block.links,
            sentence=block.text.endswith(SENTENCE_ENDS),
            paragraph=element.tag in PARAGRAPH_TAGS,
            heading=is_heading,
            title=element.tag == "h1",
            densest=element in in_densest,
            in_article=element in in_article,
            outside_article=article is not None and element not in in_article,
            # In an article's own header, the headline is content but the byline is boilerplate.
            furniture=element in boilerplate
            or (element in headers and not (is_heading and element in in_main_content)),
        )

    return [build_features(block) for block in blocks]


def _find_boilerplate(
    elements: list[Element], blocks: list[Block], titles: list[Element]
) -> set[Element]:
    """Return the elements inside boilerplate such as menus, ads and nested articles (reader comments).

    A form or "sidebar-layout" with most of the text plus the title or `main` is a page wrapper, not boilerplate.
    Classes such as "comments-open" are also ignored on `main` and on the article that contains the title.
    """
    text_sizes = _compute_text_sizes(elements, blocks)
    content_marker_counts = _sum_by_subtree(
        elements, ((element, 1) for element in elements if element.cue == MAIN)
    )
    content_marker_counts += _sum_by_subtree(elements, ((title, 1) for title in titles))
    in_article = _collect_subtrees(elements, lambda element: element.tag == ARTICLE)

    def is_boilerplate(element: Element) -> bool:
        has_boilerplate_markup = element.cue == FURNITURE or (
            element.tag == ARTICLE and element.parent in in_article
        )
        if has_boilerplate_markup and content_marker_counts[element]:
            return (
                element.tag not in (ARTICLE, MAIN)
                and 2 * text_sizes[element] <= text_sizes[elements[0]]
            )
        return has_boilerplate_markup

    return _collect_subtrees(elements, is_boilerplate)


def _find_article_element(
    elements: list[Element], body_blocks: list[Block], title_counts: Counter
) -> Element | None:
    """Return the best article element, falling back to `main`. Prefer one with the title, then the largest.

    Candidates with neither the title nor more than a third of the text are skipped as teasers.
    """
    text_sizes = _compute_text_sizes(elements, body_blocks)
    candidates = (element for element in elements if element.cue in (ARTICLE, MAIN))
    eligible = [
        element
        for element in candidates
        if title_counts[element] or 3 * text_sizes[element] > text_sizes[elements[0]]
    ]
    return max(
        eligible,
        key=lambda element: (
            element.cue == ARTICLE,
            title_counts[element] > 0,
            text_sizes[element],
        ),
        default=None,
    )


def _find_densest_container(
    elements: list[Element], body_blocks: list[Block], title_counts: Counter
) -> Element | None:
    """Return the container with the highest text score.

    Each block adds its non-link length to its nearest multi-block container, and half of it to the next larger one.
    """
    block_counts = _sum_by_subtree(
        elements, ((block.element, 1) for block in body_blocks)
    )
    larger_ancestors = {}
    scores = Counter()
    for element in elements[1:]:
        larger_ancestors[element] = (
            element.parent
            if block_counts[element.parent] > block_counts[element]
            else larger_ancestors.get(element.parent)
        )
    for block in body_blocks:
        container = (
            block.element
            if block_counts[block.element] > 1
            else larger_ancestors.get(block.element) or block.element
        )
        scores[container] += _non_link_length(block)
        if larger_ancestors.get(container):
            scores[larger_ancestors[container]] += _non_link_length(block) / 2
    return max(
        scores,
        key=lambda element: scores[element]
        * (TITLE_BONUS if title_counts[element] else 1),
        default=None,
    )


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.links)


def _compute_text_sizes(elements: list[Element], blocks: list[Block]) -> Counter:
    return _sum_by_subtree(
        elements, ((block.element, _non_link_length(block)) for block in blocks)
    )


def _sum_by_subtree(
    elements: list[Element], element_values: Iterable[tuple[Element, float]]
) -> Counter:
    """Sum the values over each element and its descendants."""
    totals = Counter()
    for element, value in element_values:
        totals[element] += value
    for element in elements[:0:-1]:
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _collect_subtrees(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match the predicate and all their descendants."""
    subtree_elements = set()
    for element in elements:
        if element.parent in subtree_elements or predicate(element):
            subtree_elements.add(element)
    return subtree_elements
