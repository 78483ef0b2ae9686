"""Extract the main text of web pages using a graphical model over their DOM trees.

Each node has a binary content label. Parent-child potentials propagate evidence through the tree, so a short line
inside an article is kept while a long comment in the comments section is dropped. The output consists of the text
blocks whose marginal probability of being content reaches a threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.llm.chunks import to_list_array, map_chunks, map_texts
from wagelens.llm.frames import expand_struct, bounded_sample, lot, text_or_empty
from wagelens.llm.page_features import Pages
from wagelens.llm.page_tree import SemanticHint, NodeKind
from wagelens.llm.tree_model import fit_weights, compute_marginals
from wagelens.sources.scratch import materialize

# Prior weights per feature, as log-potentials for (content, content start, content end). The prior decides cases
# that the training pages do not cover, such as boilerplate inside an article.
_PRIOR_WEIGHTS = {
    "bias": (-2.0, -2.0, -4.0),
    "in_furniture": (-12.0, 0.0, 4.0),
    "in_declared_article": (5.0, 0.0, 0.0),
    "beside_declared_article": (-8.0, 0.0, 0.0),
    "in_core": (5.0, 0.0, 0.0),
    "remote": (-7.0, 0.0, 0.0),
    "link_share": (-5.0, 0.0, 0.0),
    "stray_box": (-6.0, 0.0, 0.0),
    "length": (3.0, 0.0, 0.0),
}
_PRIOR_PRECISION = 5.0

# If no block reaches this content probability, the page is treated as having no article.
_MIN_PROBABILITY = 0.01


@dataclass(frozen=True)
class ContentModel:
    """Per-feature weights, as log-potentials for content, content start and content end."""

    weights: dict[str, np.ndarray]

    def content_marginals(self, pages: Pages) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        features = pages.features(pages.hints)
        potentials = np.column_stack(list(features.values())) @ np.array(
            [self.weights[name] for name in features]
        )
        return compute_marginals(pages.forest, potentials)[:, 0]

    def choose_blocks(self, pages: Pages, threshold: float) -> np.ndarray:
        """Return a mask of the text nodes whose marginal is at least ``threshold`` times the highest on their page."""
        probabilities = self.content_marginals(pages) * (pages.kinds == NodeKind.TEXT)
        return probabilities >= np.maximum(
            threshold * pages.page_maximum(probabilities), _MIN_PROBABILITY
        )


def label_by_markup(
    pages: DataFrame, max_pages: int = 500, html_column: str = "html"
) -> DataFrame:
    """Derive weakly labelled training pages (``html``, ``main_text``) from an unlabelled crawl.

    Samples up to ``max_pages`` pages and keeps those whose markup declares an article. The main text is the text of
    that element, excluding boilerplate.
    """

    def extract_article_text(html_chunk: pa.Array) -> dict:
        parsed, texts = Pages.parse(html_chunk)
        markup = parsed.markup(parsed.hints)
        return {"main_text": parsed.joined(texts, markup.article & ~markup.furniture)}

    sample = bounded_sample(
        pages.select(text_or_empty(html_column).alias("html")), "html", max_pages
    )
    labelled = expand_struct(
        sample, map_texts(extract_article_text, "main_text: string", "html")
    ).filter("main_text != ''")
    return materialize(labelled, "labelled-pages")


def fit_content_model(labelled: DataFrame, max_pages: int = 500) -> ContentModel:
    """Fit the model on up to ``max_pages`` distinct (``html``, ``main_text``) rows, dropping rows with nulls.

    The training data is augmented with a copy of each page with its tag and class hints masked, so that the model
    generalizes to pages without hints. With no training pages, the weights equal the prior.
    """

    def build_labelled_nodes(rows: pa.StructArray) -> dict:
        parsed, texts = Pages.parse(rows.field("html"))
        labels = _label_nodes(parsed, texts, rows.field("main_text").to_pylist())
        node_matrix = np.column_stack([parsed.nodes, labels])
        return {
            "cells": to_list_array(
                [page.ravel() for page in parsed.per_page(node_matrix)]
            )
        }

    sample = bounded_sample(
        labelled.select("html", "main_text").dropna(), "html", max_pages
    )
    nodes = map_chunks(
        build_labelled_nodes,
        "cells: array<int>",
        F.struct("html", "main_text"),
        F.octet_length("html"),
    )
    table = (
        expand_struct(sample, nodes)
        .select(lot("html", "main_text").alias("lot"), "cells")
        .toArrow()
        .sort_by("lot")
    )
    node_matrix = pc.list_flatten(table["cells"]).to_numpy().reshape(-1, 7)
    augmented = Pages(np.tile(node_matrix[:, :-1], (2, 1)))
    features = augmented.features(
        np.where(augmented.page < len(table), augmented.hints, SemanticHint.NONE)
    )
    prior = np.array([_PRIOR_WEIGHTS.get(name, (0.0, 0.0, 0.0)) for name in features])
    labels = np.tile(node_matrix[:, -1] > 0, 2)
    weights = fit_weights(
        augmented.forest,
        np.column_stack(list(features.values())),
        labels,
        prior,
        _PRIOR_PRECISION,
    )
    return ContentModel(dict(zip(features, weights, strict=True)))


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    threshold: float = 0.5,
    html_column: str = "html",
) -> DataFrame:
    """Add or replace ``text`` with the content blocks in document order, joined by single spaces.

    A block is kept if its marginal is at least ``threshold`` times the highest block marginal on its page. That
    maximum is usually 1; when it is lower, a low-confidence article is still preferable to none.

    Every row, including duplicates, is parsed in full and independently, without a shuffle. Character references are
    decoded and whitespace is collapsed. Null or empty HTML yields an empty string. Other columns are preserved.
    """

    def extract_chunk(html_chunk: pa.Array) -> dict:
        parsed, texts = Pages.parse(html_chunk)
        return {"text": parsed.joined(texts, model.choose_blocks(parsed, threshold))}

    return expand_struct(pages, map_texts(extract_chunk, "text: string", html_column))


def _label_nodes(
    pages: Pages, texts: list[list[str]], main_texts: list[str]
) -> np.ndarray:
    """Label as content the leaves that match the main text, and their ancestors up to the lowest common container."""
    leaf_labels = []
    for blocks, main_text in zip(texts, main_texts, strict=True):
        # Match the longest blocks first so that a menu entry is not mistaken for a word in the article.
        remaining_text = f" {' '.join(main_text.split())} "
        is_matched = [False] * len(blocks)
        for i in sorted(range(len(blocks)), key=lambda i: -len(blocks[i])):
            is_matched[i] = f" {blocks[i]} " in remaining_text
            remaining_text = remaining_text.replace(f" {blocks[i]} ", " \n ", 1)
        leaf_labels += is_matched
    content = np.zeros(len(pages.kinds))
    content[pages.kinds == NodeKind.TEXT] = leaf_labels
    subtree_counts = pages.forest.sum_below(content)
    contains_all_content = (subtree_counts == pages.at_root(subtree_counts)) & (
        pages.kinds == NodeKind.CONTAINER
    )
    return (subtree_counts > 0) & (pages.forest.sum_below(contains_all_content) <= 1)
