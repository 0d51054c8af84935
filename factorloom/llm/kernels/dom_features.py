"""Extract a numeric feature vector for each DOM node in a batch of pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from factorloom.kernels.arrays import lengths_to_offsets, positions_in_runs
from factorloom.llm.kernels import html_terms as terms
from factorloom.llm.kernels.dom import Forest
from factorloom.llm.kernels.runs import mark_run_starts

_ARTICLE = terms.CUE_BITS["article"]
_CONTENT = terms.CUE_BITS["content"]
_MIN_ARTICLE_CHARS = 250
_RECORD_BLOCKS = 4


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes)."""
    builder = _NodeFeatureBuilder(forest)
    local_features = (*builder.density(), *builder.naming(), *builder.siblings())
    return np.array(
        [*local_features, *builder.position(), *builder.enclosure()], dtype=np.float32
    )


class _NodeFeatureBuilder:
    """Builds subtree, naming and sibling features, and position features relative to `core`.

    `core` is the initial article body candidate: the element directly containing the most prose.
    `on_trunk` marks the path from the root to `core`. For any other node, `fork` is its nearest
    ancestor on that path, and `branch` is the child of `fork` that contains it.
    """

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.chars = np.maximum(forest.below(forest.chars), 1)
        self.link_share = forest.below(forest.link_chars) / self.chars
        self.n_blocks = np.maximum(forest.below(forest.kinds == terms.TEXT), 1)
        self.n_titles = forest.below(forest.kinds == terms.TITLE)
        self.depth = forest.above(np.ones(len(forest.nodes)))
        self.root = forest.roots[forest.pages]
        self.is_furniture = forest.cues & terms.BOILERPLATE_CUES > 0
        self.families = np.where(
            forest.parents == forest.nodes, -1 - forest.nodes, forest.parents
        )
        _, group_ids, group_sizes = np.unique(
            self.families * (forest.sorts.max() + 2) + forest.sorts,
            return_inverse=True,
            return_counts=True,
        )
        self.n_twins = group_sizes[group_ids]
        self.twin_chars = np.bincount(group_ids, self.chars * (1 - self.link_share))[
            group_ids
        ]
        self.twin_headings = np.bincount(
            group_ids, forest.below(forest.kinds == terms.HEADING)
        )[group_ids]
        # A record is one of several small siblings sharing a signature, e.g. a comment or teaser.
        is_small = (
            (self.n_blocks > 1)
            & (self.n_blocks <= _RECORD_BLOCKS)
            & (self.n_titles == 0)
        )
        self.is_record = is_small & (self.n_twins > 1) & (forest.kinds != terms.SECTION)

        self.prose = self._prose()
        self.core = forest.best_of_page(self.prose)
        self.on_trunk = forest.holds(forest.nodes, self.core)
        self.fork = forest.nearest(self.on_trunk)
        self.branch = forest.nearest(self.on_trunk[forest.parents])

    def density(self) -> Iterator[np.ndarray]:
        forest = self.forest
        container = forest.nearest(self.n_blocks > 1)
        leaves = np.flatnonzero(forest.ends == forest.nodes + 1)
        first_block = leaves[np.searchsorted(leaves, forest.nodes)]
        for nodes in (
            forest.nodes,
            container,
            container[forest.parents[container]],
            self.branch,
            self.core,
        ):
            yield self.chars[nodes] / self.chars[self.root]
            yield self.chars[nodes] / self.n_blocks[nodes]
            yield self.link_share[nodes]
            yield self.n_blocks[nodes]
            yield self.n_titles[nodes]
            yield self.n_twins[nodes]
            yield self.twin_chars[nodes] / np.maximum(self.twin_chars[self.root], 1)
            yield self.twin_headings[nodes]
            yield forest.kinds[nodes]
            yield forest.kinds[forest.parents[first_block[nodes]]]
            yield forest.chars[first_block[nodes]]
            yield (forest.ends[nodes] - nodes) / self.n_blocks[nodes]
        yield self.prose / np.maximum(self.prose[self.core], 1e-30)

    def naming(self) -> Iterator[np.ndarray]:
        forest = self.forest
        for bit in terms.CUE_BITS.values():
            yield forest.above((forest.cues & bit > 0) & ~self.on_trunk)
        # The absence of a cue is a stronger signal on pages that label their boilerplate.
        page_cues = np.bitwise_or.reduceat(forest.cues * ~self.on_trunk, forest.roots)
        yield np.bitwise_count(page_cues & terms.BOILERPLATE_CUES)[forest.pages]
        is_non_header_boilerplate = (
            forest.cues & terms.BOILERPLATE_CUES & ~terms.CUE_BITS["header"] > 0
        )
        boilerplate_depth = forest.above(is_non_header_boilerplate & ~self.on_trunk)
        yield boilerplate_depth
        yield forest.below(forest.chars * (boilerplate_depth > 0)) / self.chars
        # Prose before the body candidate suggests that the candidate is a long comment thread.
        prose_before = lengths_to_offsets(
            (forest.chars - forest.link_chars) * (boilerplate_depth == 0)
        )
        for nodes in (self.branch, self.core):
            yield prose_before[nodes] - prose_before[self.root]
        yield forest.above(self.is_furniture & self.on_trunk)
        for kind in (
            terms.TITLE,
            terms.HEADING,
            terms.CAPTION,
            terms.PARAGRAPH,
            terms.QUOTE,
        ):
            yield forest.above(forest.kinds == kind)

    def siblings(self) -> Iterator[np.ndarray]:
        forest = self.forest
        n_siblings = np.maximum(forest.of_children(np.ones(len(forest.nodes))), 1)[
            forest.parents
        ]
        yield n_siblings
        yield self.chars * n_siblings / self.chars[forest.parents]
        yield forest.above(self.is_record & ~self.on_trunk)
        # Body paragraphs are the children of `core` whose signature accounts for most of its text.
        in_core = (
            (self.fork == self.core)
            & ~self.on_trunk
            & (self.n_blocks[self.branch] == 1)
        )
        yield in_core * self.twin_chars[self.branch] / self.chars[self.core]

        parent_ids = self.families
        order = np.argsort(parent_ids, kind="stable")
        ranks = np.argsort(order)
        yield positions_in_runs(mark_run_starts(parent_ids[order]))[ranks]
        for step in (-1, 1):
            neighbors = order.take(ranks + step, mode="clip")
            is_sibling = (parent_ids[neighbors] == parent_ids) & (
                neighbors != forest.nodes
            )
            yield np.where(is_sibling, self.chars[neighbors], -1)[self.branch]
            yield np.where(is_sibling, self.link_share[neighbors], -1)[self.branch]
            yield np.where(is_sibling, self.is_furniture[neighbors], -1)[self.branch]

    def position(self) -> Iterator[np.ndarray]:
        forest = self.forest
        yield self.depth
        yield self.on_trunk
        yield self.depth - self.depth[self.fork]
        parent_has_more_blocks = self.n_blocks[forest.parents] > self.n_blocks
        branching_depth = forest.above(parent_has_more_blocks)
        yield branching_depth[self.core] - branching_depth[self.fork]
        blocks_before = lengths_to_offsets(forest.kinds == terms.TEXT)
        yield blocks_before[:-1] - blocks_before[self.core]
        yield blocks_before[:-1] - blocks_before[self.root]
        yield blocks_before[forest.ends[self.root]] - blocks_before[forest.ends]
        yield self.chars[self.fork] / self.chars[self.root]

    def enclosure(self) -> Iterator[np.ndarray]:
        forest = self.forest
        for mask in (
            forest.cues & _ARTICLE > 0,
            forest.cues & _CONTENT > 0,
            self.n_titles > 0,
        ):
            core_ancestor = forest.nearest(mask)[self.core]
            yield np.where(
                mask[core_ancestor], forest.holds(core_ancestor, forest.nodes), -1
            )
            yield forest.above(mask & self.on_trunk)
        is_title = (forest.kinds == terms.TITLE) & (
            forest.nodes < forest.ends[self.core]
        )
        title = forest.best_of_page(is_title * forest.nodes)
        yield np.where(is_title[title], np.sign(forest.ends - 1 - title), 0)
        # Second article candidate: the smallest element with the title and enough prose after it.
        prose_before = lengths_to_offsets(forest.chars - forest.link_chars)
        prose_after_title = prose_before[forest.ends] - prose_before[forest.ends[title]]
        article = forest.nearest(prose_after_title >= _MIN_ARTICLE_CHARS)[title]
        in_article = np.where(is_title[title], forest.holds(article, forest.nodes), -1)
        yield in_article
        yield np.where(in_article == 0, self.n_blocks[article], 0)

        trunk_child_signature = np.full(len(forest.nodes), -2)
        np.maximum.at(
            trunk_child_signature,
            forest.parents[self.on_trunk],
            forest.sorts[self.on_trunk],
        )
        has_trunk_signature = (
            forest.sorts[self.branch] == trunk_child_signature[self.fork]
        )
        yield has_trunk_signature
        yield has_trunk_signature * (forest.cues[self.branch] & (_ARTICLE | _CONTENT))

    def _prose(self) -> np.ndarray:
        """Score each element by the non-link text length of its own blocks, weighted by context."""
        forest = self.forest
        penalties = forest.above(
            2 * (self.is_furniture & (self.n_titles == 0)) + self.is_record / 2
        )
        penalties += 3 * (forest.above(forest.cues & terms.CUE_BITS["comment"] > 0) > 0)
        in_article = forest.above(forest.cues & _ARTICLE > 0) > 0
        weights = 0.4 ** np.minimum(penalties, 20) * (1 + 2 * in_article)
        containers = forest.nearest(self.n_blocks > 1)
        weighted_chars = (forest.chars - forest.link_chars) * weights
        scores = np.bincount(containers, weighted_chars, len(forest.nodes))
        enclosing = forest.parents[
            forest.nearest(self.n_blocks[forest.parents] > self.n_blocks)
        ]
        is_smaller_than_page = self.chars[enclosing] < self.chars[self.root]
        has_title, has_heading = (
            (counts > 0) | (counts[enclosing] > 0) & is_smaller_than_page
            for counts in (self.n_titles, forest.below(forest.kinds == terms.HEADING))
        )
        title_boost = np.select(
            [self.n_titles > 0, has_title, has_heading], [12, 4, 2], default=1
        )
        return scores * title_boost * np.where(forest.kinds == terms.LIST, 0.3, 1)
