"""Main text extraction from web pages with a conditional random field (CRF) over the DOM tree.

Each node has a binary label indicating whether it contains main text. Its features determine its unary potential.
A pairwise potential on the edge to its parent propagates context, so short lines in an article are kept and long
lines in a comment thread are dropped.
"""

from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, length, lit, xxhash64

from starmart.llm.batches import add_computed_columns, text_or_empty
from starmart.llm.dom import Forest, NodeKind, parse_pages
from starmart.llm.fitting import stratified_sample, minimize
from starmart.llm.page_features import Features, extract_node_features, is_boilerplate
from starmart.llm.tree_field import Marginals, TreeMarkovField

# Longer pages are excluded from training only; extraction still handles them.
MAX_TRAINING_PAGE_CHARS = 200_000


@dataclass(frozen=True)
class ExtractionModel:
    """CRF feature weights. `weights` is None if the training set was empty."""

    weights: np.ndarray | None

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's probability of containing main text, conditioned on its whole page."""
        if self.weights is None:
            return np.full(len(forest.kind), 0.5)
        return _infer_beliefs(
            TreeMarkovField(forest.parent, forest.depth),
            extract_node_features(forest),
            self.weights,
        ).on


def label_by_markup(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Build weakly labelled examples (`html`, `main_text`) from at most `max_pages` of `pages` (`page_id`, `html`).

    Only pages with exactly one innermost `<article>` or `<main>` outside boilerplate are labelled; the rest are
    dropped. Add manually labelled pages so that the model also covers sites without semantic markup.
    """

    def label_batch(html: pa.Array) -> list:
        forest = parse_pages(html.to_pylist())
        outside_boilerplate = forest.enclosing(is_boilerplate(forest)) == 0
        is_main = (forest.kind == NodeKind.MAIN) & outside_boilerplate
        is_innermost = is_main & (forest.subtree_sums(is_main) == 1)
        has_single_main = np.bincount(forest.page, is_innermost)[forest.page] == 1
        return [
            forest.join_blocks(
                (forest.enclosing(is_innermost) > 0)
                & outside_boilerplate
                & has_single_main
            )
        ]

    sampled_df = stratified_sample(
        pages, "page_id", lit(0), {0: max(pages.count(), 1)}, max_pages
    )
    return add_computed_columns(
        sampled_df.select("html"), "html", "main_text string", label_batch
    ).filter("main_text != ''")


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 1_000, l2_penalty: float = 1.0
) -> ExtractionModel:
    """Train on at most `max_pages` rows of `labelled_df` by maximizing the L2-regularized conditional likelihood.

    `labelled_df` has `html` and `main_text` (the expected blocks, one per line). Rows with a null in either column
    are ignored.
    """
    valid_df = labelled_df.filter(
        isnotnull("main_text") & (length("html") <= MAX_TRAINING_PAGE_CHARS)
    )
    examples = valid_df.select(
        *(text_or_empty(name).alias(name) for name in ("html", "main_text"))
    )
    examples = examples.orderBy(xxhash64("html", "main_text")).take(max_pages)
    return fit_extractor(
        [row.html for row in examples], [row.main_text for row in examples], l2_penalty
    )


def fit_extractor(
    pages: list[str], main_texts: list[str], l2_penalty: float
) -> ExtractionModel:
    """Fit the CRF in memory. The gradient is the expected feature counts (from message passing) minus the observed."""
    if not pages:
        return ExtractionModel(None)
    forest = parse_pages(pages)
    tree = TreeMarkovField(forest.parent, forest.depth)
    features = extract_node_features(forest)

    def count_features(node_probs: np.ndarray, edge_probs: np.ndarray) -> np.ndarray:
        unary_counts = sum(
            np.bincount(indices, node_probs, features.n_weights)
            for indices in features.own
        )
        return unary_counts + np.bincount(features.tie, edge_probs, features.n_weights)

    labels = forest.subtree_sums(_label_content_blocks(forest, main_texts)) > 0
    observed_counts = count_features(labels, labels & (forest.depth > 0))

    # Diagonal preconditioning: smaller steps for frequent features even out the curvature and save most iterations.
    scale = (count_features(np.ones(len(labels)), np.ones(len(labels))) + 100) ** -0.4

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights = x * scale
        node_probs, edge_probs, log_partition = _infer_beliefs(tree, features, weights)
        loss = (
            log_partition
            - observed_counts @ weights
            + l2_penalty / 2 * (weights @ weights)
        )
        return (
            loss,
            (
                count_features(node_probs, edge_probs)
                - observed_counts
                + l2_penalty * weights
            )
            * scale,
        )

    return ExtractionModel(
        minimize(objective, np.zeros(features.n_weights), max_steps=80) * scale
    )


def extract_main_text(
    pages: DataFrame, model: ExtractionModel, threshold: float = 0.5
) -> DataFrame:
    """Add `text`: all blocks of `html` with a marginal of at least `threshold`, one per line in document order.

    Also add `confidence`, the mean probability of the labels predicted for the page's blocks. Null, empty and
    text-free pages get empty text and confidence 1. Malformed markup and arbitrarily deep nesting are supported.
    An untrained model keeps every block. Rows are processed independently, including duplicates. Existing columns
    with these names are overwritten, and empty input produces empty output.
    """

    def extract_batch(html: pa.Array) -> list:
        forest = parse_pages(html.to_pylist())
        marginals = model.marginals(forest)
        is_text = forest.kind == NodeKind.TEXT
        keep_mask = marginals >= threshold
        expected_errors = np.bincount(
            forest.page, np.abs(keep_mask - marginals) * is_text
        )
        return [
            forest.join_blocks(keep_mask),
            1 - expected_errors / np.maximum(np.bincount(forest.page, is_text), 1),
        ]

    return add_computed_columns(
        pages, "html", "text string, confidence double", extract_batch
    )


def _infer_beliefs(
    tree: TreeMarkovField, features: Features, weights: np.ndarray
) -> Marginals:
    return tree.infer(weights[features.own].sum(axis=0), weights[features.tie])


def _label_content_blocks(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Label blocks by sequence alignment with the main text, so a teaser that repeats a line is not matched."""
    is_content = np.zeros(len(forest.kind), bool)
    text_nodes = np.flatnonzero(forest.kind == NodeKind.TEXT)
    nodes_by_page = np.split(
        text_nodes, np.searchsorted(forest.page[text_nodes], range(1, len(main_texts)))
    )
    for nodes, main_text in zip(nodes_by_page, main_texts, strict=True):
        texts = [forest.texts[node] for node in nodes]
        for start, _, size in SequenceMatcher(
            None, texts, main_text.split("\n")
        ).get_matching_blocks():
            is_content[nodes[start : start + size]] = True
    return is_content
