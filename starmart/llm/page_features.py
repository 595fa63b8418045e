"""DOM node features for the extraction model: markup, text length, link density and position on the page.

Position is relative to two reference nodes: the most likely headline and the content core, which is the element that
directly contains the most prose. Both are heuristics, and the model learns how much weight to give them.
"""

import re
from typing import NamedTuple

import numpy as np

from starmart.llm.dom import Forest, ContentHint, NodeKind

# Phrases typical of notices, ads and comment threads.
_BOILERPLATE_PHRASE = re.compile(
    "©|cookie|rights reserved|privacy policy|advertisement|sponsored|subscribe|newsletter|sign up|log in|read more"
    "|share this|comments|reply"
)
_BOILERPLATE_PHRASE_CHARS = 240
_LENGTH_BIN_EDGES = [1, 15, 40, 100, 250, 800]
_RATIO_BIN_EDGES = [0.001, 0.15, 0.4, 0.75]
_PROSE_KINDS = [
    NodeKind.TEXT,
    NodeKind.H1,
    NodeKind.HEADING,
    NodeKind.PARAGRAPH,
    NodeKind.ITEM,
    NodeKind.LIST,
    NodeKind.QUOTE,
]


class Features(NamedTuple):
    """Per-node weight indices for the unary potential (`own`) and the pairwise potential with the parent (`tie`)."""

    own: np.ndarray
    tie: np.ndarray
    n_weights: int


class _Trait(NamedTuple):
    """A categorical node feature with `size` categories; `a * b` is the feature cross."""

    values: np.ndarray
    size: int

    def __mul__(self, other: "_Trait") -> "_Trait":
        return _Trait(self.values * other.size + other.values, self.size * other.size)


def is_boilerplate(forest: Forest) -> np.ndarray:
    """Return a mask of the elements whose tag or content hint marks them as boilerplate."""
    return np.isin(forest.kind, [NodeKind.ASIDE, NodeKind.FORM]) | (
        forest.hint >= ContentHint.CHROME
    )


def extract_node_features(forest: Forest) -> Features:
    is_text = forest.kind == NodeKind.TEXT
    boilerplate = is_boilerplate(forest)
    node_chars = np.fromiter(map(len, forest.texts), np.int64, len(is_text))
    subtree_chars = forest.subtree_sums(node_chars)
    subtree_blocks = forest.subtree_sums(is_text)
    link_density = forest.subtree_sums(forest.link_chars) / np.maximum(subtree_chars, 1)
    prose_chars = (node_chars - forest.link_chars) * (link_density < 0.5)
    has_phrase = [
        0 < len(t) < _BOILERPLATE_PHRASE_CHARS
        and bool(_BOILERPLATE_PHRASE.search(t.lower()))
        for t in forest.texts
    ]

    in_content = (
        forest.enclosing(
            ((forest.kind == NodeKind.MAIN) | (forest.hint == ContentHint.CONTENT))
            & ~boilerplate
        )
        > 0
    )
    headline = _find_headlines(forest, boilerplate, in_content, link_density)[
        forest.page
    ]
    container = _nearest_unskipped_ancestor(
        forest, np.isin(forest.kind, _PROSE_KINDS) | (subtree_blocks == 1)
    )
    core = _find_content_cores(
        forest, prose_chars, container, boilerplate, in_content, headline
    )[forest.page]
    contains_core = forest.holds(core)
    in_core = forest.lies_in(core)
    is_wrapper = (
        ~np.isin(forest.kind, [*_PROSE_KINDS, NodeKind.TABLE, NodeKind.CELL])
        & ~contains_core
        & ~forest.holds(headline)
    )
    _, sibling_group, group_sizes = np.unique(
        forest.look * len(is_text) + forest.parent,
        return_inverse=True,
        return_counts=True,
    )

    kind = _Trait(forest.kind, len(NodeKind))
    hint = _Trait(forest.hint, len(ContentHint))
    zone = _zone_feature(forest, core, headline)
    path_match = _path_match_feature(forest, core, prose_chars, node_chars)
    length_bin = _bucketize(subtree_chars, _LENGTH_BIN_EDGES)
    link_bin = _bucketize(link_density, _RATIO_BIN_EDGES)
    block_count_bin = _bucketize(subtree_blocks, [1, 2, 3, 5])
    in_boilerplate = _bucketize(forest.enclosing(boilerplate & ~contains_core), [1])
    wrapper_depth = _bucketize(forest.enclosing(is_wrapper), [1, 2])
    # If a page explicitly marks its boilerplate, its unmarked elements are more likely to be content.
    marks_boilerplate = _bucketize(
        np.bincount(forest.page, boilerplate & (forest.kind != NodeKind.FORM))[
            forest.page
        ],
        [1],
    )
    features = [
        _page_edge_feature(forest, core) * path_match * _bucketize(in_core, [1]),
        zone * path_match * marks_boilerplate,
        path_match
        * wrapper_depth
        * marks_boilerplate
        * _bucketize(container == core, [1]),
        marks_boilerplate * kind * in_boilerplate,
        kind * hint,
        kind * length_bin,
        kind * link_bin,
        zone * _bucketize(is_text, [1]),
        zone * kind,
        zone * link_bin,
        zone * wrapper_depth,
        zone * _in_main_feature(forest, core) * in_boilerplate,
        in_boilerplate * _bucketize(in_content, [1]),
        in_boilerplate * hint,
        length_bin * link_bin,
        wrapper_depth
        * _bucketize(group_sizes[sibling_group], [2, 4])
        * block_count_bin,
        _bucketize(
            forest.subtree_sums(has_phrase) / np.maximum(subtree_blocks, 1),
            _RATIO_BIN_EDGES,
        )
        * wrapper_depth,
        _bucketize(
            forest.subtree_sums(prose_chars)
            / np.maximum(np.bincount(forest.page, prose_chars), 1)[forest.page],
            _RATIO_BIN_EDGES,
        ),
        _Trait(
            np.where(is_text, len(NodeKind) + forest.kind[forest.parent], forest.kind),
            2 * len(NodeKind),
        ),
    ]
    offsets = np.cumsum([0, *(feature.size for feature in features)])
    *unary_indices, pairwise_indices = (
        offset + feature.values for offset, feature in zip(offsets, features)
    )
    return Features(np.stack(unary_indices), pairwise_indices, offsets[-1])


def _zone_feature(forest: Forest, core: np.ndarray, headline: np.ndarray) -> _Trait:
    """Assign each node its first matching zone. The story is the lowest common ancestor of the core and headline."""
    node_ids = np.arange(len(core))
    is_common_ancestor = forest.holds(core) & (forest.holds(headline) | (headline < 0))
    in_story = forest.lies_in(
        _argmax_per_page(forest, is_common_ancestor * forest.depth)[forest.page]
    )
    in_similar_sibling = (
        forest.enclosing(
            (forest.look == forest.look[core]) & (forest.parent == forest.parent[core])
        )
        > 0
    )
    zones = {
        "around the core": forest.holds(core),
        "around the headline": forest.holds(headline),
        "in the core": forest.lies_in(core) & (node_ids > headline),
        "in a sibling with the core's class": in_similar_sibling
        & (forest.look[core] % 2 == 1),
        "before the story": ~in_story & (node_ids < core),
        "after the story": ~in_story,
        "before the headline": node_ids < headline,
        "in a sibling with the core's tag": in_similar_sibling,
        "before the core": node_ids < core,
        "after the core": node_ids >= core,
    }
    return _Trait(np.select(list(zones.values()), range(len(zones))), len(zones))


def _path_match_feature(
    forest: Forest, core: np.ndarray, prose_chars: np.ndarray, node_chars: np.ndarray
) -> _Trait:
    """Return 2 if most of a node's text has the core's dominant tag/class path, 1 if between such blocks, else 0."""
    in_core = forest.lies_in(core)
    _, path_ids = np.unique(
        forest.enclosing(forest.look) * len(forest.titles) + forest.page,
        return_inverse=True,
    )
    dominant_path = path_ids[
        _argmax_per_page(forest, np.bincount(path_ids, prose_chars * in_core)[path_ids])
    ][forest.page]
    is_match = (node_chars > 0) & (path_ids == dominant_path)
    cum_matches = np.cumsum(is_match & in_core)
    between_matches = (
        in_core
        & (cum_matches > cum_matches[core])
        & (cum_matches < cum_matches[forest.end[core] - 1])
    )
    return _Trait(
        np.where(
            forest.subtree_sums(np.where(is_match, node_chars, -node_chars)) > 0,
            2,
            between_matches,
        ),
        3,
    )


def _in_main_feature(forest: Forest, core: np.ndarray) -> _Trait:
    """Return 2 inside the innermost `<article>` or `<main>` containing the core, 1 outside it, or 0 if none exists."""
    main = _argmax_per_page(
        forest, (forest.holds(core) & (forest.kind == NodeKind.MAIN)) * forest.depth
    )[forest.page]
    return _Trait((forest.kind[main] == NodeKind.MAIN) * (1 + forest.lies_in(main)), 3)


def _page_edge_feature(forest: Forest, core: np.ndarray) -> _Trait:
    """Encode whether a node contains its page's first block, last block or both. Nodes containing the core get 0."""
    root = np.flatnonzero(forest.depth == 0)[forest.page]
    blocks_before = np.append(0, np.cumsum(forest.kind == NodeKind.TEXT))
    at_start = blocks_before[:-1] == blocks_before[root]
    at_end = blocks_before[forest.end] == blocks_before[forest.end[root]]
    return _Trait((at_start + 2 * at_end) * ~forest.holds(core), 4)


def _bucketize(values: np.ndarray, bin_edges: list) -> _Trait:
    return _Trait(np.searchsorted(bin_edges, values, side="right"), len(bin_edges) + 1)


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return the highest-scoring node of each page, taking the first on ties."""
    roots = np.flatnonzero(forest.depth == 0)
    best_nodes = np.flatnonzero(
        scores == np.maximum.reduceat(scores, roots)[forest.page]
    )
    return best_nodes[np.searchsorted(best_nodes, roots)]


def _find_headlines(
    forest: Forest,
    boilerplate: np.ndarray,
    in_content: np.ndarray,
    link_density: np.ndarray,
) -> np.ndarray:
    """Return each page's most likely headline node, or -1 if there is none.

    Scoring favors top-level headings that match the page title, and penalizes links and boilerplate.
    """
    parent_kind = forest.kind[forest.parent]
    headings = np.flatnonzero(
        (forest.kind == NodeKind.TEXT)
        & np.isin(parent_kind, [NodeKind.H1, NodeKind.HEADING])
    )
    in_banner = (forest.enclosing(forest.kind == NodeKind.HEADER) > 0) & ~in_content
    base_scores = (
        3.0 * (parent_kind == NodeKind.H1)
        + in_content
        - 2 * forest.enclosing(boilerplate)
        - 2 * in_banner
        - 2 * link_density
    )
    scores = np.zeros(len(parent_kind))
    for node in headings.tolist():
        text = forest.texts[node]
        title = forest.titles[forest.page[node]]
        title_bonus = (
            2 + 2 * min(len(text) / len(title), 1)
            if title and (text in title or title in text)
            else 0
        )
        scores[node] = base_scores[node] + title_bonus
    best_nodes = _argmax_per_page(forest, scores)
    return np.where(scores[best_nodes] > 1, best_nodes, -1)


def _nearest_unskipped_ancestor(forest: Forest, skip_mask: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor-or-self that is not in `skip_mask`, falling back to its root."""
    ancestors = np.where(skip_mask, forest.parent, np.arange(len(skip_mask)))
    while (ancestors != ancestors[ancestors]).any():
        ancestors = ancestors[ancestors]
    return ancestors


def _find_content_cores(
    forest: Forest,
    prose_chars: np.ndarray,
    container: np.ndarray,
    boilerplate: np.ndarray,
    in_content: np.ndarray,
    headline: np.ndarray,
) -> np.ndarray:
    """Return each page's content core, the element with the highest weighted prose length.

    Prose is down-weighted inside boilerplate, before the headline, and by the number of other prose containers
    between it and the headline. Individually wrapped blocks count towards their `container` only to the extent
    that it consists of such blocks.
    """
    node_ids = np.arange(len(prose_chars))
    weight = (
        prose_chars
        * 0.02 ** np.minimum(forest.enclosing(boilerplate), 8)
        * np.where(in_content, 8, 1)
    )
    weight = np.where(
        node_ids == headline,
        weight / 4,
        np.where(node_ids < headline, weight / 20, weight),
    )
    direct_scores = np.bincount(
        _nearest_unskipped_ancestor(forest, np.isin(forest.kind, _PROSE_KINDS)),
        weight,
        len(node_ids),
    )
    purity = np.bincount(container, prose_chars, len(node_ids)) / np.maximum(
        forest.subtree_sums(prose_chars + forest.link_chars), 1
    )
    wrapped_scores = (
        np.bincount(container, weight, len(node_ids))
        * purity**2
        * np.where(forest.depth > 0, 0.9, 0.5)
    )

    long_blocks = np.flatnonzero(
        (prose_chars >= 60) & (node_ids > headline) & (headline >= 0)
    )
    is_first_block = np.zeros(len(node_ids), bool)
    is_first_block[
        long_blocks[np.unique(container[long_blocks], return_index=True)[1]]
    ] = True
    containers_before = np.cumsum(is_first_block) - is_first_block
    containers_between = np.where(
        headline >= 0, (containers_before - containers_before[headline]).clip(0, 2), 0
    )
    return _argmax_per_page(
        forest, np.maximum(direct_scores, wrapped_scores) * 0.12**containers_between
    )
