"""Deep-shallow suffix sorting (Manzini and Ferragina), vectorized across all unsorted groups.

Suffixes are bucketed by their first two bytes and sorted to a shallow depth with multikey quicksort, which resolves
most ties. Quicksort is slow on the long common prefixes that remain, so those groups are sorted with blind tries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.texts import Texts

_SHALLOW_DEPTH = 16
_KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 2048


def suffix_ranks(
    texts: Texts, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket and first ``depth`` bytes. A rank counts the smaller suffixes, so ties share one.

    ``depth`` must be at least 8, and every suffix must have at least ``depth`` bytes.
    """
    shallow_depth = min(_SHALLOW_DEPTH, depth - depth % _KEY_BYTES)
    prefix_keys = (
        buckets.astype(np.int64) << 16
        | texts.data[starts].astype(np.int64) << 8
        | texts.data[starts + 1]
    )
    _, group_ids, sizes = np.unique(
        prefix_keys, return_inverse=True, return_counts=True
    )
    ranks = lengths_to_offsets(sizes)[group_ids]
    permutation = np.random.default_rng(0).permutation(len(starts))
    _multikey_quicksort(
        texts, starts, _TieGroups.among(ranks, permutation, 0), shallow_depth
    )
    if depth > shallow_depth:
        _blind_trie_sort(
            texts, starts, _TieGroups.among(ranks, permutation, shallow_depth), depth
        )
    return ranks


@dataclass
class _TieGroups:
    """Suffixes (``members``) that still share a rank, with their ``group`` ids and each group's common prefix depth."""

    ranks: np.ndarray
    members: np.ndarray
    group: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray

    @classmethod
    def among(cls, ranks: np.ndarray, members: np.ndarray, depth: int) -> _TieGroups:
        sizes = np.bincount(ranks)
        return cls(
            ranks, members, ranks[members], sizes, np.full(len(sizes), depth)
        )._only(sizes > 1)

    def pick(self, values: np.ndarray) -> np.ndarray:
        """Pick one value per group and return it for each member. Members are shuffled, so the choice is random."""
        group_values = np.empty(len(self.sizes), values.dtype)
        group_values[self.group] = values
        return group_values[self.group]

    def divide(
        self, subgroup_ids: np.ndarray, depths: np.ndarray, max_depth: int
    ) -> _TieGroups:
        """Rank the subgroups, which are numbered in sort order, and keep the ties that have not hit ``max_depth``."""
        sizes = np.bincount(subgroup_ids, minlength=len(depths))
        self.ranks[self.members] += (
            lengths_to_offsets(sizes)[subgroup_ids]
            - lengths_to_offsets(self.sizes)[self.group]
        )
        return _TieGroups(self.ranks, self.members, subgroup_ids, sizes, depths)._only(
            (sizes > 1) & (depths < max_depth)
        )

    def _only(self, group_mask: np.ndarray) -> _TieGroups:
        indices = np.flatnonzero(group_mask[self.group])
        groups = np.flatnonzero(group_mask)
        new_group_ids = lengths_to_offsets(group_mask)[self.group[indices]]
        return _TieGroups(
            self.ranks,
            self.members[indices],
            new_group_ids,
            self.sizes[groups],
            self.depths[groups],
        )


def _multikey_quicksort(
    texts: Texts, starts: np.ndarray, ties: _TieGroups, max_depth: int
) -> None:
    """Three-way partition each group around a pivot's key. Only the equal partition advances to the next key."""
    while len(ties.members):
        keys = texts.octets[starts[ties.members] + ties.depths[ties.group]].byteswap()
        pivots = ties.pick(keys)
        subgroup_ids = 3 * ties.group + (keys >= pivots) + (keys > pivots)
        ties = ties.divide(
            subgroup_ids, (ties.depths[:, None] + [0, _KEY_BYTES, 0]).ravel(), max_depth
        )


def _blind_trie_sort(
    texts: Texts, starts: np.ndarray, ties: _TieGroups, max_depth: int
) -> None:
    """Sort each group with a blind trie, whose nodes store only their depth and branching bytes.

    Each pass picks a leaf for every unresolved branch. Each suffix in that branch is compared with the leaf once, to
    find the depth and byte at which it diverges from the leaf's path. The sort order is the path's smaller branches
    from the top down, then the leaf, then the larger branches from the bottom up.
    """
    while len(ties.members):
        suffix_starts = starts[ties.members]
        leaf_starts = ties.pick(suffix_starts)
        node_depths = _first_difference(
            texts, suffix_starts, leaf_starts, ties.depths.min(), max_depth
        )
        branch_bytes, leaf_bytes = (
            texts.data[offsets + np.minimum(node_depths, max_depth - 1)]
            for offsets in (suffix_starts, leaf_starts)
        )
        path_order = np.where(
            branch_bytes < leaf_bytes, node_depths, 2 * max_depth - node_depths
        )
        sort_keys, subgroup_ids = np.unique(
            (ties.group * (2 * max_depth + 1) + path_order) << 8 | branch_bytes,
            return_inverse=True,
        )
        depths = np.empty(len(sort_keys), np.int64)
        depths[subgroup_ids] = node_depths + 1
        ties = ties.divide(subgroup_ids, depths, max_depth)


def _first_difference(
    texts: Texts, left: np.ndarray, right: np.ndarray, min_depth: int, max_depth: int
) -> np.ndarray:
    tails = sliding_window_view(texts.data[min_depth:], max_depth - min_depth)
    depths = np.full(len(left), max_depth)
    pairs = np.flatnonzero(left != right)
    for indices in np.array_split(pairs, len(pairs) // _COMPARISON_BATCH_SIZE + 1):
        mismatches = tails[left[indices]] != tails[right[indices]]
        first_diff = mismatches.argmax(axis=1)
        depths[indices] = np.where(
            mismatches[np.arange(len(indices)), first_diff],
            min_depth + first_diff,
            max_depth,
        )
    return depths
