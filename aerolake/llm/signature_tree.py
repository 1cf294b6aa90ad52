"""Signature trees and a dual-tree traversal for finding candidate pairs of similar leaves.

Each node summarizes the sets in its subtree with the OR of their token bitmaps and their size range. The bits shared
by two nodes give an upper bound on the overlap of any pair of their sets, and hence on their Jaccard similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from aerolake.llm.arrays import counts_to_segment_ids

FAN_OUT = 4
# Number of bitmap words compared per traversal step; bounds memory usage.
_STEP_WORDS = 2**18


class TreeLevel(NamedTuple):
    """One level of a signature tree, stored as parallel arrays with one entry per node."""

    bitmaps: np.ndarray
    # Minimum set size, and maximum number of tokens that any one set maps to the bitmap.
    least_size: np.ndarray
    most_tokens: np.ndarray
    # Maximum number of collisions within any one set: tokens whose bit is already set by another of its tokens.
    hidden: np.ndarray
    # Whether all sets are known to be connected to every other settled set. Pairs of settled nodes are skipped.
    settled: np.ndarray


def build_leaves(
    bits: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    settled: np.ndarray,
    width: int,
) -> TreeLevel:
    """Build one leaf per set from token bit positions below ``width``; ``counts`` is the number of positions per set.

    A set's size may exceed its count, because tokens unique to that set can be omitted.
    """
    bitmaps = np.zeros((len(counts), width // 64 + 1), np.uint64)
    word_indices = counts_to_segment_ids(counts) * bitmaps.shape[1] + bits // 64
    np.bitwise_or.at(
        bitmaps.ravel(), word_indices, np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return TreeLevel(bitmaps, sizes, counts, counts - _popcount(bitmaps), settled)


def build_parent_level(children: TreeLevel, fan_out: int = FAN_OUT) -> TreeLevel:
    """Build the parent level by merging every ``fan_out`` consecutive children into one node."""
    starts = np.arange(0, len(children.bitmaps), fan_out)
    reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.logical_and)
    return TreeLevel(
        *(reducer.reduceat(field, starts) for reducer, field in zip(reducers, children))
    )


def find_candidate_pairs(
    left: TreeLevel, right: TreeLevel | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ``(left leaf, right leaf, max overlap)`` for pairs whose similarity may reach ``percent``.

    If ``right`` is None, self-join ``left`` and emit each pair once. If every token maps to a distinct bit, the
    overlaps and pairs are exact. Pruning is more effective when similar leaves are close together.
    """
    trees = [[left], [left if right is None else right]]
    while max(len(tree[-1].bitmaps) for tree in trees) > FAN_OUT:
        for tree in trees:
            tree.append(build_parent_level(tree[-1]))
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    batch_size = max(1, _STEP_WORDS // (left.bitmaps.shape[1] * FAN_OUT**2))

    roots = np.zeros(1, np.intp)
    stack = [(len(trees[0]) - 1, roots, roots)]
    while stack:
        level, left_parents, right_parents = stack.pop()
        left_nodes, right_nodes = (tree[level] for tree in trees)
        i = (left_parents[:, None] * FAN_OUT + left_child).ravel()
        j = (right_parents[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (i < len(left_nodes.bitmaps)) & (j < len(right_nodes.bitmaps))
        if right is None:
            is_valid &= i <= j if level else i < j
        i, j, overlap = _promising(
            left_nodes, i[is_valid], right_nodes, j[is_valid], percent
        )
        if level:
            stack += [
                (
                    level - 1,
                    i[start : start + batch_size],
                    j[start : start + batch_size],
                )
                for start in range(0, len(i), batch_size)
            ]
        elif len(i):
            yield i, j, overlap


def _promising(
    ours: TreeLevel, i: np.ndarray, theirs: TreeLevel, j: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node pairs whose Jaccard upper bound reaches ``percent``, unless both nodes are settled."""
    overlap = _popcount(ours.bitmaps[i] & theirs.bitmaps[j]) + np.minimum(
        ours.hidden[i], theirs.hidden[j]
    )
    overlap = np.minimum(
        overlap, np.minimum(ours.most_tokens[i], theirs.most_tokens[j])
    )
    union = (
        np.maximum(ours.least_size[i], overlap)
        + np.maximum(theirs.least_size[j], overlap)
        - overlap
    )
    is_candidate = (100 * overlap >= percent * union) & ~(
        ours.settled[i] & theirs.settled[j]
    )
    return i[is_candidate], j[is_candidate], overlap[is_candidate]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
