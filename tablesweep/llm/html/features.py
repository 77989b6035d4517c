"""Vectorized feature extraction for the DOM nodes of a batch of pages."""

from collections.abc import Sequence

import numpy as np

from tablesweep.llm.batches import sizes_to_offsets
from tablesweep.llm.html.dom import FLAG_BITS, NODE_FLAGS, Page

_BOILERPLATE_HINTS = ("navigation", "frame", "aside", "advert", "notice", "comment")
_BOILERPLATE_MASK = FLAG_BITS["furniture"] | sum(
    FLAG_BITS[f"hint_{name}"] for name in _BOILERPLATE_HINTS
)
_HEADER_MASK = FLAG_BITS["header"] | FLAG_BITS["hint_header"]
_CONTENT_MASK = FLAG_BITS["article"] | FLAG_BITS["main"] | FLAG_BITS["hint_content"]
# One bitmask per page region, matched against the flags of the enclosing elements.
_REGION_MASKS = (
    *(FLAG_BITS["article"], _CONTENT_MASK, _BOILERPLATE_MASK, _HEADER_MASK),
    *(
        FLAG_BITS["form"],
        FLAG_BITS["title"],
        FLAG_BITS["paragraph"],
        FLAG_BITS["jargon"],
    ),
)


def extract_node_features(pages: Sequence[Page]) -> np.ndarray:
    """Return one row of tag, attribute, subtree, ancestor and sibling features per node."""
    n_nodes = np.array([len(page.nodes) for page in pages], np.int64)
    n_blocks = np.array([len(page.blocks) for page in pages], np.int64)
    node_rows = [
        (node.parent, node.depth, node.marks, node.ancestor_marks, node.first, node.end)
        for page in pages
        for node in page.nodes
    ]
    block_rows = [
        (len(b.text), b.link_chars, b.n_tags, b.node) for p in pages for b in p.blocks
    ]
    parent, depth, flags, ancestor_flags, start, end = (
        np.array(node_rows, np.int64).reshape(-1, 6).T
    )
    block_chars, block_link_chars, block_tags, leaf = (
        np.array(block_rows, np.int64).reshape(-1, 4).T
    )

    root = np.repeat(sizes_to_offsets(n_nodes)[:-1], n_nodes)
    parent = root + np.maximum(parent, 0)
    start, end = (
        bound + np.repeat(sizes_to_offsets(n_blocks)[:-1], n_nodes)
        for bound in (start, end)
    )
    block_flags = (flags | ancestor_flags)[
        leaf + np.repeat(sizes_to_offsets(n_nodes)[:-1], n_blocks)
    ]

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[end] - prefix_sums[start]

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[start] - prefix_sums[start[root]]

    def sum_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * (depth > 0), len(parent))

    chars = sum_subtree(block_chars)
    link_chars = sum_subtree(block_link_chars)
    block_prose_chars = (block_chars - block_link_chars) * (
        block_flags & _BOILERPLATE_MASK == 0
    )
    prose_chars = sum_subtree(block_prose_chars)
    n_children = sum_children(1)
    max_child_chars = np.zeros(len(parent))
    np.maximum.at(max_child_chars, parent, (chars - link_chars) * (depth > 0))
    is_paragraph = flags & FLAG_BITS["paragraph"] > 0

    columns = [
        flags & mask > 0
        for mask in (
            *map(FLAG_BITS.get, NODE_FLAGS),
            _BOILERPLATE_MASK,
            _HEADER_MASK,
            _CONTENT_MASK,
        )
    ]
    columns += [depth, chars, end - start, n_children, link_chars / chars]
    columns += [
        chars / (sum_subtree(block_tags) + 1),
        chars / (end - start),
        chars / chars[root],
    ]
    columns += [
        prose_chars / (prose_chars[root] + 1),
        sum_preceding(block_prose_chars) / (prose_chars[root] + 1),
    ]
    columns += [sum_preceding(block_flags & FLAG_BITS["title"] > 0), end[root] - end]
    columns += [prose_chars[parent] / (prose_chars[root] + 1), chars / chars[parent]]
    columns += [n_children[parent], start - start[parent], end[parent] - end]
    columns += [(chars - link_chars) / (max_child_chars[parent] + 1)]
    columns += [max_child_chars[parent] / chars[parent]]
    columns += [(link_chars[parent] - link_chars) / (chars[parent] - chars + 1)]
    columns += [sum_children(is_paragraph), sum_children(is_paragraph)[parent]]
    columns += [sum_children(chars * is_paragraph)[parent] / chars[parent]]
    n_headings = sum_children(flags & FLAG_BITS["heading"] > 0)
    columns += [
        n_headings,
        n_headings[parent],
        sum_children(chars * is_paragraph) / chars,
    ]
    columns += [flags[parent] & FLAG_BITS[name] > 0 for name in ("section", "only_id")]
    for mask in _REGION_MASKS:
        region_chars = sum_subtree(block_chars * (block_flags & mask > 0))
        columns += [
            ancestor_flags & mask > 0,
            flags[parent] & mask > 0,
            region_chars / chars,
        ]
        columns += [region_chars[parent] / chars[parent], region_chars[root] > 0]
    return np.array(columns, np.float32).T
