"""Main text extraction from web pages, using a minimum cut between content and boilerplate.

A page is modelled as a graph of text blocks. A logistic classifier gives the cost of mislabelling each block, which
becomes its capacity to the source or the sink. Edges between adjacent blocks, and between DOM siblings, penalize
labelling them differently. As a result, a one-word paragraph is kept with its article, and a long sentence among
links is dropped with them. Maximum flow finds the minimum-cost labelling of the whole page.

Pages are processed in their input partitions, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64

from tickerloom.llm.block_features import BlockFeatures, extract_block_features
from tickerloom.llm.min_cut import label_by_min_cut
from tickerloom.llm.page_blocks import Block, parse_page

# Feature weights before any fitting, in log-odds that a block is content.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-4.0,
    length=0.5,
    links=-8.0,
    sentence=0.75,
    paragraph=1.25,
    heading=1.0,
    title=3.5,
    densest=5.0,
    in_article=4.5,
    outside_article=-8.0,
    furniture=-20.0,
)
# Log-odds are scaled by this factor and rounded to integer capacities, so that the flow is exact.
CAPACITY_UNITS = 100
# Effective sample size against the prior, in blocks. Fixed for any sample, because pages share their templates.
SAMPLE_WEIGHT = 100
FITTING_STEPS = 2000


@dataclass(frozen=True)
class Extractor:
    """Classifier `weights`, and the log-odds penalties for labelling `neighbours` or `siblings` differently."""

    weights: BlockFeatures = PRIOR_WEIGHTS
    neighbours: float = 1.0
    siblings: float = 0.5

    def main_text(self, html: Column) -> Column:
        """Extract a page's article, dropping menus, headers, footers, sidebars, notices, adverts, forms and comments.

        Blocks are returned in page order, one per line, including duplicates. A page that is null or empty or has no
        content yields an empty string, and a block whose two labels cost the same is dropped. Pages are parsed in
        full regardless of length or nesting depth, and invalid UTF-8 bytes become replacement characters.
        """

        @arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                ["\n".join(self.content(page.as_py() or "")) for page in pages],
                pa.string(),
            )

        return extract_main_text(make_valid_utf8(html))

    def content(self, html: str) -> list[str]:
        """Return the text of a page's content blocks, which are those on the source side of the minimum cut."""
        blocks, gains, edges = self.graph(html)
        return [
            block.text
            for block, is_content in zip(blocks, label_by_min_cut(gains, edges))
            if is_content
        ]

    def graph(
        self, html: str
    ) -> tuple[list[Block], list[int], list[tuple[int, int, int]]]:
        """Return a page's blocks, with the gains and weighted edges that `label_by_min_cut` expects."""
        elements, blocks = parse_page(html)
        log_odds = (
            np.array(extract_block_features(elements, blocks), float).reshape(
                -1, len(PRIOR_WEIGHTS)
            )
            @ self.weights
        )
        edges = [
            (src, dst, round(weight * CAPACITY_UNITS))
            for src, dst, weight in self._ties(blocks)
        ]
        return blocks, np.rint(log_odds * CAPACITY_UNITS).astype(int).tolist(), edges

    def _ties(self, blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
        """Yield edges between adjacent blocks, decaying with DOM distance, and same-tag siblings at any distance."""
        last_index = {}
        for index, block in enumerate(blocks):
            if index:
                yield index - 1, index, self.neighbours / max(block.distance - 1, 1)
            sibling_key = block.element.parent, block.element.tag
            if sibling_key in last_index:
                yield last_index[sibling_key], index, self.siblings
            last_index[sibling_key] = index


def fit_extractor(
    pages: DataFrame, sample_pages: int = 2000, initial: Extractor = Extractor()
) -> Extractor:
    """Fit the classifier to a crawl's `html`, using a hash-based sample of at most `sample_pages` distinct pages.

    No manual labels are needed: they are derived from pages whose markup identifies the article. Each block is used
    once with and once without those markup features, so the weights generalize to pages with no semantic markup.
    If there are no such pages to learn from, as in an empty table, the weights are unchanged.
    """
    candidates = pages.select("html", (xxhash64("html") / 2.0**64 + 0.5).alias("draw"))
    candidates = candidates.filter(
        col("html").isNotNull() & (col("draw") * pages.count() <= sample_pages)
    )
    sample = (
        candidates.distinct()
        .orderBy("draw")
        .limit(sample_pages)
        .select(make_valid_utf8("html"))
    )
    # Features are quantized, which bounds the rows collected to the driver regardless of page length.
    examples = (
        sample.mapInArrow(
            _extract_training_examples, "features array<double>, label double"
        )
        .groupBy("features", "label")
        .count()
    )
    if not (example_counts := sorted(examples.collect())):
        return initial
    features, labels, counts = map(np.array, zip(*example_counts))
    return replace(
        initial,
        weights=BlockFeatures(
            *_fit_logistic_regression(
                features, labels, counts, np.array(initial.weights)
            ).tolist()
        ),
    )


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch[0]):
        rows = []
        for block in extract_block_features(*parse_page(page.as_py())):
            if block.in_article or block.outside_article:
                label = float(
                    block.in_article and not block.furniture and block.links < 0.5
                )
                quantized = block._replace(
                    length=round(block.length), links=round(block.links * 4) / 4
                )
                masked = quantized._replace(
                    in_article=0, outside_article=0, furniture=0
                )
                rows += [
                    {"features": list(map(float, features)), "label": label}
                    for features in (quantized, masked)
                ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with a unit Gaussian prior centred on `prior`. A Hessian bound guarantees descent."""
    weighted_features = features.T * (SAMPLE_WEIGHT * counts / counts.sum())
    inv_hessian_bound = np.linalg.inv(
        weighted_features @ features / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(FITTING_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        weights = weights - inv_hessian_bound @ (
            weighted_features @ (probabilities - labels) + weights - prior
        )
    return weights
