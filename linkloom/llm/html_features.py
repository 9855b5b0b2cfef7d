"""Node features for the HTML content extraction model: markup, text and position in the page.

Attribute hints and text cues are treated as ordinary features rather than hard rules, because they
are ambiguous: a section named "discussion" may be part of a paper or contain reader comments.
"""

import numpy as np

from linkloom.llm.arrays import find_roots, offsets_of
from linkloom.llm.html_tree import TEXT_CUES, HINTS, KINDS, PageTrees
from linkloom.llm.tree_model import TreeBatch

# Text shorter than this is treated as a label (e.g. a name or a date) rather than prose.
_LABEL_CHARS = 60

# Score multipliers for selecting the main content container. The penalty applies per boilerplate
# signal (an enclosing menu, comment, etc.) and the bonus per article signal.
_DOUBT, _BONUS = 0.01, 5.0

_NON_CONTENT_HINTS = tuple(hint for hint in HINTS if hint != "content")
_CONTAINER_KINDS = ("box", "section")


def _leaf_range(trees: PageTrees) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last leaf under each node, or the node itself if it has no text."""
    nodes = np.arange(len(trees.end))
    leaves = np.append(trees.leaves, 0)
    start, stop = np.searchsorted(trees.leaves, [nodes, trees.end])
    return tuple(
        np.where(start < stop, leaves[idx], nodes) for idx in (start, stop - 1)
    )


def _has_similar_sibling(trees: PageTrees, mask: np.ndarray) -> np.ndarray:
    """Flag nodes in ``mask`` that have a sibling in ``mask`` with the same kind and CSS class."""
    group_keys = np.column_stack(
        [trees.page, trees.parent, trees.kind, trees.signature]
    )[mask]
    _, group_ids, counts = np.unique(
        group_keys, axis=0, return_inverse=True, return_counts=True
    )
    has_sibling = np.zeros(len(mask), bool)
    has_sibling[mask] = counts[group_ids] > 1
    return has_sibling


def _is_record(trees: PageTrees) -> np.ndarray:
    """Flag likely comments and teasers: repeated siblings that start or end with a label."""
    leaf_count = trees.total(trees.is_a("text"))
    in_title = trees.is_a("headline", "heading")[trees.parent]
    is_label = (trees.chars < _LABEL_CHARS) & ~in_title | (
        2 * trees.link_chars > trees.chars
    )
    first, last = _leaf_range(trees)
    is_candidate = (
        trees.is_a(*_CONTAINER_KINDS, "item", "article")
        & (leaf_count >= 2)
        & (leaf_count <= 6)
    )
    is_candidate &= (
        is_label[first] | is_label[last] & ~trees.is_a("paragraph")[trees.parent[last]]
    )
    return _has_similar_sibling(trees, is_candidate)


def _direct_prose_length(trees: PageTrees, text_lengths: np.ndarray) -> np.ndarray:
    """Sum text lengths over each container's paragraphs, lists and tables, excluding nested containers."""
    is_flow = trees.is_a(
        "text", "paragraph", "headline", "heading", "list", "item", "table", "figure"
    )
    has_one_descendant = trees.end - np.arange(len(text_lengths)) == 2
    is_flow |= (
        has_one_descendant & trees.is_a(*_CONTAINER_KINDS, "cell") & (trees.hints == 0)
    )
    container = find_roots(
        np.where(is_flow, trees.parent, np.arange(len(text_lengths)))
    )
    return np.bincount(container, text_lengths, len(text_lengths))


def _find_landmarks(
    trees: PageTrees, is_boilerplate: np.ndarray, is_record: np.ndarray
) -> list[np.ndarray]:
    """Return masks for each page's main content container and its headline, where present."""
    non_link_chars = trees.chars - trees.link_chars
    nodes = np.arange(len(trees.end))
    has_content_hint = trees.has_hint("content") & ~trees.is_plainly_named
    is_content = trees.is_a("article", "main") | has_content_hint
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    is_wrapper = (
        is_content
        | trees.is_a("form")
        | (trees.total(trees.is_a("headline", "main")) > 0)
    )
    is_wrapper &= 2 * trees.total(non_link_chars) > trees.of_page(
        trees.total(non_link_chars)
    )
    is_wrapper &= (trees.total(trees.is_a("text")) > 2) & ~(
        is_boilerplate & trees.has_hint("comments")
    )
    in_boilerplate = trees.within(is_boilerplate & ~is_wrapper)
    in_content = trees.within(is_content)
    titles = (
        trees.is_a("headline")
        & (trees.total(non_link_chars) > 0)
        & (~in_boilerplate | in_content)
    )
    prose_score = _direct_prose_length(
        trees, non_link_chars * _DOUBT ** (2 * in_boilerplate + trees.within(is_record))
    )
    article_signals = (
        (trees.total(titles) > 0) & (trees.depth > 0),
        in_content,
        trees.is_a("article"),
    )
    is_body = trees.best_of_page(
        prose_score * _BONUS ** np.sum(article_signals, axis=0)
    )
    body_end = trees.of_page(trees.total(is_body * trees.end))
    return [is_body, trees.best_of_page(titles * (nodes < body_end) * (nodes + 1.0))]


def _sibling_sums(
    trees: PageTrees, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum integer or boolean ``values`` over each node's preceding and following siblings."""
    order = np.argsort(trees.parent, kind="stable")
    values = values * (trees.parent >= 0)
    prefix_sums = offsets_of(values[order])
    parents = trees.parent[order]
    start, end = (
        np.searchsorted(parents, trees.parent, side) for side in ("left", "right")
    )
    rank = np.argsort(order)
    return (
        prefix_sums[rank] - prefix_sums[start],
        prefix_sums[end] - prefix_sums[rank + 1],
    )


def _log_scale(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log1p(count) / 8, 1)


def _markup_features(trees: PageTrees) -> list[np.ndarray]:
    has_non_content_hint = trees.has_hint(*_NON_CONTENT_HINTS)
    return [
        *(trees.is_a(kind) for kind in KINDS),
        trees.has_hint("content"),
        *(trees.has_hint(hint) & trees.is_plainly_named for hint in _NON_CONTENT_HINTS),
        *(
            trees.has_hint(hint) & ~trees.is_plainly_named
            for hint in _NON_CONTENT_HINTS
        ),
        trees.is_plainly_named,
        has_non_content_hint & ~trees.is_plainly_named,
        trees.signature != 0,
    ]


def _text_features(
    trees: PageTrees, is_record: np.ndarray, starts_comments: np.ndarray
) -> list[np.ndarray]:
    """Compute features from the text of each node and its siblings."""
    chars = trees.total(trees.chars)
    leaf_count = trees.total(trees.is_a("text"))
    first, last = _leaf_range(trees)

    def char_ratio(char_counts: np.ndarray) -> np.ndarray:
        return trees.total(char_counts) / np.maximum(chars, 1)

    link_density = char_ratio(trees.link_chars)
    has_heading = trees.is_a("headline", "heading")[trees.parent[first]] & (
        leaf_count > 1
    )
    is_prose = trees.is_a("paragraph") & (chars >= _LABEL_CHARS)
    return [
        *map(
            _log_scale,
            (chars, chars / np.maximum(leaf_count, 1), *trees.chars[[first, last]]),
        ),
        chars / np.maximum(trees.of_page(chars), 1),
        leaf_count == 1,
        link_density,
        link_density > 0.6,
        *(
            trees.link_chars[leaf] / np.maximum(trees.chars[leaf], 1)
            for leaf in (first, last)
        ),
        char_ratio(trees.chars * (trees.cues > 0)),
        *(trees.has_cue(cue)[first] for cue in TEXT_CUES),
        *((trees.has_cue(cue) & trees.is_caption)[first] for cue in TEXT_CUES),
        trees.total(trees.has_cue("author")) / np.maximum(leaf_count, 1),
        char_ratio(trees.chars * trees.within(is_record)),
        char_ratio(trees.chars * trees.within(trees.is_a("paragraph"))),
        trees.total(trees.controls + trees.is_a("form")) > 0,
        has_heading,
        _has_similar_sibling(trees, has_heading),
        _has_similar_sibling(trees, leaf_count == 1),
        *(
            count > 0
            for mask in (is_prose, has_heading)
            for count in _sibling_sums(trees, mask)
        ),
        _sibling_sums(trees, starts_comments & (leaf_count == 1))[0] > 0,
    ]


def _node_features(trees: PageTrees) -> np.ndarray:
    """Build the feature matrix, with one row per node and all values in [0, 1]."""
    nodes = np.arange(len(trees.end))
    is_record = _is_record(trees)
    first_leaf, _ = _leaf_range(trees)
    starts_comments = (trees.is_caption & trees.has_cue("comments"))[first_leaf]
    boilerplate_signals = [
        trees.is_a("menu", "header", "footer", "sidebar", "form"),
        trees.is_plainly_named,
        starts_comments & trees.is_a(*_CONTAINER_KINDS),
    ]
    is_body, is_title = _find_landmarks(
        trees, np.any(boilerplate_signals, axis=0), is_record
    )
    has_body = trees.total(is_body) > 0
    has_title = trees.total(is_title) > 0
    root = trees.of_page(nodes)
    body, title = (
        root + trees.total(mask * (nodes - root))[root] for mask in (is_body, is_title)
    )
    in_article = trees.within(trees.is_a("article") & has_body)
    is_peripheral = ~(has_body | has_title)
    is_body_sibling = (trees.parent == trees.parent[body]) & is_peripheral
    is_same_kind_sibling = is_body_sibling & (trees.kind == trees.kind[body])
    # Lowest common ancestor of the headline and the body.
    is_common_ancestor = trees.best_of_page(
        (has_body & has_title) * (trees.depth + 1.0)
    )
    position_features = [
        is_body,
        has_body,
        has_title,
        trees.within(is_body),
        trees.within(is_title),
        in_article,
        trees.within(trees.is_a("main")),
        trees.within(trees.has_hint("content") & has_body),
        trees.within(is_common_ancestor & (trees.depth > 0)),
        body == root,
        trees.is_a("headline", "heading")[trees.parent[first_leaf[body]]]
        & (nodes < body),
        is_peripheral & ~in_article & (trees.of_page(trees.total(in_article)) > 0),
        is_peripheral & (nodes < title),
        (nodes > title) & (nodes < body) & (title > root),
        nodes >= trees.end[body],
        is_body_sibling,
        is_same_kind_sibling,
        is_same_kind_sibling & (trees.signature == trees.signature[body]),
        *(trees.within(signal & is_peripheral) for signal in boilerplate_signals),
        trees.within(np.any(boilerplate_signals, axis=0))[body] & (title == root),
    ]
    columns = [
        *_markup_features(trees),
        *_text_features(trees, is_record, starts_comments),
        *position_features,
    ]
    return np.array(columns, np.float32).T


def build_model_input(trees: PageTrees) -> TreeBatch:
    """Build a ``TreeBatch`` in which uninformative nodes have zeroed features and no children.

    Uninformative nodes are elements without text, and boxes without hints that contain all of their
    parent container's text. This keeps predictions independent of how many wrappers a page uses.
    """
    chars = trees.total(trees.chars)
    nodes = np.arange(len(trees.end))
    is_plain_box = trees.is_a("box") & (trees.hints == 0)
    is_wrapper = (
        is_plain_box
        & (chars == chars[trees.parent])
        & trees.is_a(*_CONTAINER_KINDS)[trees.parent]
    )
    representative = find_roots(np.where(is_wrapper, trees.parent, nodes))
    parent = np.where(trees.parent < 0, -1, representative[trees.parent])
    return TreeBatch(
        parent,
        trees.depth,
        _node_features(trees) * ~(is_wrapper | (chars == 0))[:, None],
    )
