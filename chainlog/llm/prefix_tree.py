"""Task-local Jaccard similarity join using a prefix tree traversal.

Set elements are sorted by descending frequency, so that similar sets share a path. The tree is implicit
in the sorted paths: a node is a range of paths with a common prefix. The traversal uses every set as a
probe and tracks its running overlap, so a shared edge is counted once for all the sets below it.
A probe is pruned from a subtree as soon as the remaining lengths show that it cannot reach the threshold.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from chainlog.llm.batches import lengths_to_offsets


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the smallest label in each set's connected component.

    Two sets are connected if they share a label or their similarity is at least ``threshold``.
    """
    labels = labels.copy()
    for set_idx, matches, _ in iter_similar_sets(sets, labels, threshold):
        connected_labels = labels[np.append(matches, set_idx)]
        labels[np.isin(labels, connected_labels)] = connected_labels.min()
    return labels


def iter_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, matching indices, similarities), covering each similar pair with different labels once.

    The caller may merge ``labels`` in place during iteration to skip pairs that are already connected.
    """
    paths, n_elements = _encode_shared_elements(sets)
    order = np.array(
        sorted(
            range(len(sets)), key=lambda set_idx: paths[set_idx].astype(">u4").tobytes()
        )
    )
    tree = _PrefixTree([paths[set_idx] for set_idx in order], n_elements)
    sizes = np.array([len(sets[set_idx]) for set_idx in order])

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    stack = [(0, len(sets), 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while stack:
        start, end, depth, probes, overlap = stack.pop()
        max_overlap = overlap + tree.remaining(start, end, depth, probes)
        # Visit each pair once, using the earlier set as the probe.
        is_candidate = (probes < end - 1) & meets_threshold(
            max_overlap, sizes[probes] + sizes[start:end].min()
        )
        subtree_labels = labels[order[start:end]]
        if (subtree_labels == subtree_labels[0]).all():
            is_candidate &= labels[order[probes]] != subtree_labels[0]
        if not is_candidate.any():
            continue
        branch_depth, children = tree.branch(start, end)
        probes = probes[is_candidate]
        overlap = overlap[is_candidate] + tree.overlap(
            tree.paths[start][depth:branch_depth], probes
        )
        stack.extend(
            (*child, branch_depth, probes, overlap) for child in reversed(children)
        )
        if not children:
            size_sums = sizes[probes] + sizes[start]
            is_similar = meets_threshold(overlap, size_sums)
            yield order[start], order[probes[is_similar]], (
                overlap / (size_sums - overlap)
            )[is_similar]


def _encode_shared_elements(sets: Sequence[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Return each set as sorted frequency ranks, dropping elements unique to one set, and the number of ranks."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    n_shared = int((counts > 1).sum())
    ranked_sets = np.split(
        rank[element_ids], lengths_to_offsets([len(members) for members in sets])[1:-1]
    )
    return [np.sort(ranks[ranks < n_shared]) for ranks in ranked_sets], n_shared


class _PrefixTree:
    """An implicit prefix tree over sorted paths. A node is the range ``[start, end)`` of paths passing through it."""

    def __init__(self, paths: list[np.ndarray], n_elements: int):
        self.paths = paths
        self._elements = n_elements
        self._lengths = np.array([len(path) for path in paths])
        self._ends = np.cumsum(self._lengths)
        self._common = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)]
        )
        ranks = np.concatenate(paths)
        path_ids = np.repeat(np.arange(len(paths)), self._lengths)
        self._entries = path_ids * n_elements + ranks
        bitmap_bytes = -(-len(paths) // 8)
        bitmaps = np.zeros(n_elements * bitmap_bytes, np.uint8)
        np.add.at(
            bitmaps,
            ranks * bitmap_bytes + (path_ids >> 3),
            (1 << (path_ids & 7)).astype(np.uint8),
        )
        self._holders = bitmaps.reshape(n_elements, bitmap_bytes)

    def branch(self, start: int, end: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the depth at which a node branches or ends, and its child ranges."""
        if end - start == 1:
            return self._lengths[start], []
        prefix_lengths = self._common[start : end - 1]
        branch_depth = prefix_lengths.min()
        return branch_depth, list(
            pairwise(
                [
                    start,
                    *(start + 1 + np.flatnonzero(prefix_lengths == branch_depth)),
                    end,
                ]
            )
        )

    def overlap(self, edge: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Count the elements of ``edge`` that each probe contains."""
        bits = self._holders[edge].take(probes >> 3, axis=1) >> (probes & 7).astype(
            np.uint8
        )
        return (bits & 1).sum(axis=0, dtype=np.int32)

    def remaining(
        self, start: int, end: int, depth: int, probes: np.ndarray
    ) -> np.ndarray:
        """Bound each probe's further overlap below ``depth`` by the shorter of its suffix and the longest path's."""
        next_rank = self.paths[start][depth - 1] + 1 if depth else 0
        suffix_starts = np.searchsorted(
            self._entries, probes * self._elements + next_rank
        )
        return np.minimum(
            self._ends[probes] - suffix_starts, self._lengths[start:end].max() - depth
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
