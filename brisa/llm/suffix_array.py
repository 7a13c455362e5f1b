"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

The first phase groups suffixes by their longest Lyndon prefix. It processes groups in descending
order and appends each member's prefix to that of its previous smaller suffix (its parent), moving the
parent to a new group just above its old one. The second phase processes groups in ascending order and
sorts each by the suffixes that follow its prefix, which are already sorted. Every suffix is processed
once per phase and moves its parent at most once. As in Bertram, Ellert and Fischer (2021), group
members are ordered with an integer sort. Using radix sort avoids comparing suffixes or keys, so the
running time is linear in the total text length.

Sorting one text at a time would cost several numpy calls per group. Instead, the algorithm is
vectorized across texts, and each call processes one group from every text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from brisa.llm.arrays import (
    segment_ids,
    concat_ranges,
    runs,
    start_offsets,
    segment_bounds,
)


class _FinalizedGroups(NamedTuple):
    """One finalized group per text. A group's id is its start index in the suffix array."""

    groups: np.ndarray
    members: np.ndarray
    # Each member consists of its Lyndon prefix, ``repeats`` more copies of it, and then suffix ``after``.
    repeats: np.ndarray
    after: np.ndarray


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Numpy uses counting sort for each 16-bit digit."""
    order = keys.astype(np.uint16).argsort(kind="stable")
    for shift in range(16, int(keys.max(initial=0)).bit_length(), 16):
        order = order.take(
            (keys >> shift).astype(np.uint16).take(order).argsort(kind="stable")
        )
    return order


class _SuffixGroups:
    """Suffixes grouped by their current prefix. Member lists are append-only; stale entries are skipped on read."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        size = len(symbols)
        order = _radix_argsort(sort_keys := segment_ids(lengths) * 257 + symbols)
        starts, counts = runs(sort_keys.take(order))
        self.listed = np.empty(2 * size, np.int32)
        self.used = size
        self.listed[:size] = order
        self.group_of, self.ending_at, self.end, self.list_start, self.list_length = (
            np.empty((5, size + 1), np.int32)
        )
        self._open(starts, counts, starts, self.listed[:size])

    def _open(
        self,
        groups: np.ndarray,
        counts: np.ndarray,
        list_starts: np.ndarray,
        members: np.ndarray,
    ) -> None:
        ends = groups + counts
        self.end[groups], self.ending_at[ends] = ends, groups
        self.list_start[groups], self.list_length[groups] = list_starts, counts
        self.group_of[members] = groups.repeat(counts)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the members of ``groups`` in text order, and each member's group id."""
        lengths = self.list_length.take(groups)
        entries = self.listed.take(concat_ranges(self.list_start.take(groups), lengths))
        group_ids = self.group_of.take(entries)
        is_current = group_ids == groups.repeat(lengths)
        return entries[is_current], group_ids[is_current]

    def promote(self, parents: np.ndarray, copies: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, ordered by the number of prefix copies appended."""
        shift = int(copies.max()).bit_length()
        sort_keys = (self.group_of.take(parents).astype(np.int64) << shift) + copies
        order = _radix_argsort(sort_keys)
        parents = parents.take(order)
        sort_keys = sort_keys.take(order)
        starts, counts = runs(sort_keys)
        old_groups = sort_keys.take(starts) >> shift
        first_splits, split_counts = runs(old_groups)
        last_splits = first_splits + split_counts - 1
        new_groups = (
            self.end.take(old_groups)
            - (starts + counts).take(last_splits).repeat(split_counts)
            + starts
        )

        partial_splits = first_splits[
            new_groups.take(first_splits) > old_groups.take(first_splits)
        ]
        shrunk_groups = old_groups.take(partial_splits)
        ends = new_groups.take(partial_splits)
        self.end[shrunk_groups], self.ending_at[ends] = ends, shrunk_groups
        self.listed[self.used : self.used + len(parents)] = parents
        self._open(new_groups, counts, self.used + starts, parents)
        self.used += len(parents)


def _lyndon_groups(symbols: np.ndarray, lengths: np.ndarray) -> list[_FinalizedGroups]:
    """Group suffixes by Lyndon prefix, in descending order. Each text must start with a unique smallest sentinel."""
    groups = _SuffixGroups(symbols, lengths)
    finalized = []
    # Among the unprocessed suffixes, a member's neighbours outside its group are its previous and
    # next smaller suffixes.
    previous = np.arange(-1, len(symbols), dtype=np.int32)
    following = previous + 2
    lower_bounds = start_offsets(lengths) + 1
    cursors = lengths.cumsum()
    while len(cursors := cursors[is_active := cursors > lower_bounds]):
        lower_bounds = lower_bounds[is_active]
        cursors = groups.ending_at.take(cursors)
        members, group_ids = groups.members(cursors)
        ends = following.take(members)
        first_indices, copies = segment_bounds(ends[:-1] != members[1:])
        last_indices = first_indices + copies - 1
        parents = previous.take(members.take(first_indices))
        next_smaller = ends.take(last_indices)
        following[parents], previous[next_smaller] = next_smaller, parents
        groups.promote(parents, copies)
        repeats = (last_indices.repeat(copies) - np.arange(len(members))).astype(
            np.int32
        )
        finalized.append(
            _FinalizedGroups(group_ids, members, repeats, next_smaller.repeat(copies))
        )
    return finalized


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of consecutive byte strings with these lengths, as offsets into ``data``."""
    symbols = np.insert(data.astype(np.int16) + 1, start_offsets(lengths), 0)
    # Each text is terminated by the next text's sentinel. Sentinels keep rank 0.
    ranks = np.zeros(len(symbols) + 1, np.int32)
    for groups, members, repeats, next_smaller in reversed(
        _lyndon_groups(symbols, lengths + 1)
    ):
        starts, counts = runs(groups)
        order = _radix_argsort(
            (starts.repeat(counts) + repeats) * len(ranks) + ranks.take(next_smaller)
        )
        ranks[members.take(order)] = concat_ranges(groups.take(starts), counts)
    positions = np.empty(len(data), np.int64)
    positions[ranks[:-1][symbols > 0] - segment_ids(lengths) - 1] = np.arange(len(data))
    return positions
