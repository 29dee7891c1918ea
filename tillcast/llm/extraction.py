"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A classifier scores each block from its text features and markup hints. The log odds of being content
become the capacity of the block's edge to the source or sink. Blocks that are consecutive or share a
container are connected by edges, weighted by proximity in the element tree. The minimum cut is the
labelling most consistent with both signals, so a short line inside an article is kept, a long teaser
among links is dropped, and a misleading name in the markup is not enough to remove text.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.html_blocks import HEADINGS, Block, parse_blocks
from tillcast.llm.markup_hints import compute_block_hints
from tillcast.llm.min_cut import min_cut_labels
from tillcast.llm.tasks import make_text_udf

# Text features of a block and their default weights before fitting.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.5,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 1.5,
    "container_share": 3.5,
}

_CAPACITY_PER_LOG_ODDS = 20
_EXAMPLES = pa.list_(
    pa.struct([("is_content", pa.bool_()), ("features", pa.list_(pa.float64()))])
)
_MAIN_TEXT = pa.struct(
    [("text", pa.string()), ("n_blocks", pa.int64()), ("n_kept", pa.int64())]
)


def _extract_features(blocks: list[Block], boilerplate: np.ndarray) -> np.ndarray:
    """Build a feature matrix with one row per block.

    ``container_share`` is the amount of non-link, non-boilerplate text in the block's container,
    relative to the container with the most.
    """
    container_chars = Counter()
    for block, weight in zip(blocks, (1 - boilerplate).tolist()):
        container_chars[block.element.container] += (
            weight * len(block.text) * (1 - block.link_share)
        )
    max_chars = max([1, *container_chars.values()])
    rows = [
        (
            1,
            math.log(block.text.count(" ") + 1),
            block.link_share,
            block.text[-1] in ".!?…。",
            block.element.block_tag == "p",
            block.element.block_tag in HEADINGS,
            container_chars[block.element.container] / max_chars,
        )
        for block in blocks
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


@dataclass(frozen=True)
class BlockModel:
    """Classifier weights and pairwise edge weights for labelling blocks, all in log odds.

    Attributes:
        weights: Weights of the text features.
        in_content, in_furniture: Weights of the content and boilerplate markup hints.
        beside_content: Weight of the gap between a block's content hint and the page's strongest.
        adjacency: Edge weight between consecutive sibling blocks. Decays with tree distance.
        kinship: Edge weight between a block and the previous one in its container. Both edge
            weights decrease as the boilerplate hints of the two blocks diverge.
    """

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    in_content: float = 4.0
    in_furniture: float = -8.0
    beside_content: float = -4.0
    adjacency: float = 1.0
    kinship: float = 1.0

    def labels(self, blocks: list[Block]) -> list[bool]:
        """Return whether each block of a page is content."""
        content, boilerplate = compute_block_hints(blocks)
        net_content = content * (1 - boilerplate)
        content_gap = (net_content.max(initial=0) - content).clip(min=0)
        features = np.column_stack(
            [
                _extract_features(blocks, boilerplate),
                net_content,
                boilerplate,
                content_gap,
            ]
        )
        weights = *self.weights, self.in_content, self.in_furniture, self.beside_content
        scores = (
            np.rint(features @ weights * _CAPACITY_PER_LOG_ODDS).astype(int).tolist()
        )
        hints = boilerplate.tolist()
        edges = [
            (
                u,
                v,
                round(weight * (1 - abs(hints[u] - hints[v])) * _CAPACITY_PER_LOG_ODDS),
            )
            for u, v, weight in self._ties(blocks)
        ]
        return min_cut_labels(scores, edges)

    def _ties(self, blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
        last_in_container = {}
        for index, block in enumerate(blocks):
            if index:
                yield index - 1, index, self.adjacency * 2 / max(2, block.distance)
            container = block.element.container
            if container in last_in_container:
                yield last_in_container[container], index, self.kinship
            last_in_container[container] = index


def _build_examples(pages: pa.Array) -> pa.Array:
    def build_page_examples(blocks: list[Block]) -> list[tuple[bool, list[float]]]:
        content, boilerplate = compute_block_hints(blocks)
        is_content = (content > 0.5) & (boilerplate == 0)
        has_label = is_content | (boilerplate > 0.5)
        features = _extract_features(blocks, boilerplate)[has_label]
        return list(zip(is_content[has_label].tolist(), features.tolist()))

    return pa.array(
        [build_page_examples(parse_blocks(page)) for page in pages.to_pylist()],
        _EXAMPLES,
    )


def fit_block_model(
    pages: DataFrame,
    prior: BlockModel = BlockModel(),
    sample_pages: int = 2000,
    max_blocks: int = 50_000,
    l2_penalty: float = 0.05,
) -> BlockModel:
    """Fit the feature weights to a crawl with weakly supervised logistic regression.

    Blocks with clear markup hints serve as training examples for pages that lack such hints.
    Examples come from a hash-based sample of about ``sample_pages`` pages, and at most
    ``max_blocks`` are collected. Returns the prior if either class has no examples.
    """
    sample_modulus = max(1, pages.count() // sample_pages)
    sample = pages.where(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(sample_modulus)) == 0
    )
    examples_udf = make_text_udf(pages.sparkSession, _build_examples, _EXAMPLES)
    examples = (
        sample.select("page_id", F.inline(examples_udf("html")))
        .orderBy(F.xxhash64("page_id", "is_content", "features"))
        .limit(max_blocks)
        .toArrow()
    )
    labels = examples["is_content"].to_numpy().astype(int)
    if len(set(labels)) < 2:
        return prior
    features = np.stack(examples["features"].to_numpy())
    sample_weights = 0.5 / np.bincount(labels)[labels]
    # The second derivative of the logistic loss is at most 1/4, so these steps never overshoot.
    hessian_bound = (features.T * sample_weights) @ features / 4 + l2_penalty * np.eye(
        features.shape[1]
    )
    weights = np.array(prior.weights)
    for _ in range(100):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = (errors * sample_weights) @ features + l2_penalty * (
            weights - prior.weights
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return replace(prior, weights=tuple(weights.tolist()))


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Extract the content blocks of each page's ``html``, joined by newlines in page order.

    Returns:
        One row per input row: ``page_id``, ``url``, ``text``, and the number of blocks found
        (``n_blocks``) and kept (``n_kept``).

    Null pages, empty pages and pages without content produce an empty string. Long or malformed
    pages are parsed in full. Null ids, null URLs and duplicate rows are preserved, and empty input
    returns no rows. If several cuts have equal cost, the one that keeps the fewest blocks is used.
    Other columns are dropped, regardless of name.
    """

    def extract_page(page: str) -> tuple[str, int, int]:
        blocks = parse_blocks(page)
        content_texts = [
            block.text
            for block, is_content in zip(blocks, model.labels(blocks))
            if is_content
        ]
        return "\n".join(content_texts), len(blocks), len(content_texts)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(page) for page in html_batch.to_pylist()], _MAIN_TEXT
        )

    extract_udf = make_text_udf(pages.sparkSession, extract_batch, _MAIN_TEXT)
    extracted = pages.select("page_id", "url", extract_udf("html").alias("main"))
    return extracted.select("page_id", "url", "main.*")
