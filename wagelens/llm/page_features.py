"""Batches of pages as per-DOM-node arrays, and the features that separate main content from boilerplate."""

from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wagelens.llm.page_tree import SemanticHint, NodeKind, PageTree
from wagelens.llm.tree_model import Forest

# Weights for scoring a page's core (main content) container: the fraction of a nested container's prose credited to
# its parent, and the multipliers for prose under an h1 or a lower-level heading.
_INNER_SHARE = 0.35
_HEADING_FACTORS = {NodeKind.TITLE: 5.0, NodeKind.HEADING: 3.0}


class MarkupRegions(NamedTuple):
    """Node masks for boilerplate (``furniture``), the article, and ``declared`` content (the article, else main)."""

    furniture: np.ndarray
    article: np.ndarray
    declared: np.ndarray


class Pages:
    """A batch of page trees, concatenated into a single ``nodes`` array."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        parents, depths, self.kinds, self.hints, self.chars, self.linked = nodes.T
        self.roots = np.flatnonzero(depths == 0)
        self.page = np.cumsum(depths == 0) - 1
        self.forest = Forest(parents + self.roots[self.page], depths)

    @classmethod
    def parse(cls, htmls: pa.Array) -> tuple["Pages", list[list[str]]]:
        """Parse HTML documents and return the batch along with each page's leaf texts."""
        trees = [PageTree(html) for html in htmls.to_pylist()]
        return cls(
            np.array([node for tree in trees for node in tree.nodes], np.int32)
        ), [tree.texts for tree in trees]

    def per_page(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-node values into one array per page."""
        return [
            values[start:stop] for start, stop in pairwise([*self.roots, len(values)])
        ]

    def at_root(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at its page's root."""
        return values[self.roots[self.page]]

    def on_page(self, mask: np.ndarray) -> np.ndarray:
        """Return, for each node, whether ``mask`` is set for any node on its page."""
        return np.bincount(self.page, mask)[self.page] > 0

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value on its page, floored at 0."""
        maxima = np.zeros(len(self.roots))
        np.maximum.at(maxima, self.page, values)
        return maxima[self.page]

    def joined(self, texts: list[list[str]], selected: np.ndarray) -> list[str]:
        """Concatenate the text of each page's selected leaves."""
        pages = zip(
            texts,
            self.per_page(selected),
            self.per_page(self.kinds == NodeKind.TEXT),
            strict=True,
        )
        return [
            " ".join(compress(leaf_texts, is_selected[is_leaf]))
            for leaf_texts, is_selected, is_leaf in pages
        ]

    def markup(self, hints: np.ndarray) -> MarkupRegions:
        """Assign nodes to regions from their hints. If any article on a page has an h1, those without are ignored."""
        forest = self.forest
        chars = self.forest.sum_below(self.chars)
        # Exempt layout wrappers: they may be named after an adjacent sidebar, and some sites wrap the page in a form.
        has_title = forest.sum_below(self.kinds == NodeKind.TITLE) > 0
        has_title_or_main = has_title | (
            forest.sum_below(hints == SemanticHint.MAIN) > 0
        )
        has_paragraph = forest.sum_below(self.kinds == NodeKind.PARAGRAPH) > 0
        is_wrapper = (
            has_title_or_main & has_paragraph & (2 * chars > self.at_root(chars))
        )
        boilerplate = forest.inherited((hints == SemanticHint.FURNITURE) & ~is_wrapper)
        article, main = (
            (hints == hint) & ~boilerplate & (chars > 0)
            for hint in (SemanticHint.ARTICLE, SemanticHint.MAIN)
        )
        article = forest.inherited(
            article & (has_title | ~self.on_page(article & has_title))
        )
        return MarkupRegions(
            boilerplate,
            article,
            np.where(self.on_page(article), article, forest.inherited(main)),
        )

    def features(self, hints: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the per-node feature arrays. Prose is the text outside links and boilerplate."""
        forest = self.forest
        boilerplate, article, declared = self.markup(hints)
        outside_declared = ~declared & self.on_page(declared)
        chars = forest.sum_below(self.chars)
        prose_chars = forest.sum_below(
            (self.chars - self.linked) * ~boilerplate * ~outside_declared
        )
        containers = self._containers()
        core = self._core(containers, prose_chars)
        in_core = forest.inherited(core) & ~boilerplate
        return {
            "bias": np.ones(len(chars)),
            "in_furniture": boilerplate,
            "in_declared_article": article & ~boilerplate,
            "beside_declared_article": outside_declared,
            "core": core,
            "in_core": in_core,
            "remote": self._remote(containers & in_core, prose_chars * in_core)
            & ~article,
            "link_share": forest.sum_below(self.linked) / np.maximum(chars, 1),
            "prose_share": prose_chars / np.maximum(self.at_root(prose_chars), 1),
            "length": np.minimum(prose_chars / 400, 1) * in_core * ~containers,
            "in_title": forest.inherited(self.kinds == NodeKind.TITLE) & in_core,
            "stray_box": self._stray_boxes(containers) & ~article,
        }

    def _containers(self) -> np.ndarray:
        """Flag elements that group multiple blocks. Tables and lists with paragraphs count, as they may be layout."""
        is_layout = np.isin(self.kinds, (NodeKind.LIST, NodeKind.ITEM)) & (
            self.forest.sum_below(self.kinds == NodeKind.PARAGRAPH) > 0
        )
        has_multiple_blocks = self.forest.sum_below(self.kinds == NodeKind.TEXT) > 1
        return ((self.kinds == NodeKind.CONTAINER) | is_layout) & (
            has_multiple_blocks | (self.forest.depths == 0)
        )

    def _core(self, containers: np.ndarray, prose_chars: np.ndarray) -> np.ndarray:
        """Flag the container most likely to be the article, favoring direct prose, few links, and a heading.

        A heading boosts its sibling blocks and one nested container, so it cannot boost an entire comment thread.
        """
        forest = self.forest
        direct_scores = (prose_chars - self.linked) * (self.kinds == NodeKind.TEXT)
        nested_sum, nested_max = np.zeros((2, len(direct_scores)))
        for level in reversed(forest.levels):
            propagated = (
                np.maximum(direct_scores[level] + _INNER_SHARE * nested_sum[level], 0)
                * containers[level]
            )
            np.add.at(
                direct_scores,
                forest.parents[level],
                direct_scores[level] * ~containers[level],
            )
            np.add.at(nested_sum, forest.parents[level], propagated)
            np.maximum.at(nested_max, forest.parents[level], propagated)
        scores = direct_scores + _INNER_SHARE * nested_sum
        for kind, factor in _HEADING_FACTORS.items():
            heading_chars = forest.sum_below(prose_chars * (self.kinds == kind))
            has_heading = (
                containers & (heading_chars > 0) & (prose_chars > heading_chars)
            )
            scores = np.maximum(
                scores,
                factor
                * (direct_scores + nested_max / 2)
                * (has_heading & (forest.sum_below(has_heading) == 1)),
            )
        return (
            containers
            & (scores > 0)
            & (scores == self.page_maximum(scores * containers))
        )

    def _stray_boxes(self, containers: np.ndarray) -> np.ndarray:
        """Flag single-block wrappers whose siblings are mostly paragraphs, a pattern typical of inline ads."""
        parents = self.forest.parents
        wrappers = (self.kinds == NodeKind.CONTAINER) & ~containers
        paragraph_margin = np.bincount(
            parents, (self.kinds == NodeKind.PARAGRAPH) * 1.0 - wrappers, len(parents)
        )
        return self.forest.inherited(wrappers & (paragraph_margin[parents] > 0))

    def _remote(self, containers: np.ndarray, prose_chars: np.ndarray) -> np.ndarray:
        """Flag nodes two or more containers below the core, such as comments, unless it has no shallower prose."""
        nested = (
            containers
            & self.forest.inherited(containers)[self.forest.parents]
            & (self.forest.depths > 0)
        )
        deeply_nested = self.forest.inherited(
            nested & self.forest.inherited(nested)[self.forest.parents]
        )
        in_heading = self.forest.inherited(np.isin(self.kinds, list(_HEADING_FACTORS)))
        return deeply_nested & self.on_page(
            (prose_chars > 0)
            & (self.kinds == NodeKind.TEXT)
            & ~deeply_nested
            & ~in_heading
        )
