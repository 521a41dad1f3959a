"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes.

Based on Baier, "Linear-time Suffix Sorting" (2016). The algorithm processes one group at a time, so this
implementation vectorizes across many short strings: each NumPy call performs one step for all of them.
"""

from typing import NamedTuple

import numpy as np

from fixledger.llm.batches import sizes_to_offsets, concat_ranges


class _LyndonStep(NamedTuple):
    """One finalized group per string. Each member repeats the group's Lyndon word, followed by a smaller suffix."""

    slots: np.ndarray
    members: np.ndarray
    # Primary sort key: the group's first slot plus the member's number of remaining repetitions.
    tiers: np.ndarray
    remainders: np.ndarray


def suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build suffix arrays for strings of the given ``sizes`` concatenated in ``data``, as positions in ``data``."""
    # Wrap each string in two sentinels that sort before every byte.
    offsets = sizes_to_offsets(sizes + 2)
    data_positions = concat_ranges(offsets[:-1] + 1, sizes)
    symbols = np.zeros(offsets[-1], np.uint16)
    symbols[data_positions] = data.astype(np.uint16) + 2
    symbols[offsets[1:] - 1] = 1

    ranks = np.zeros(len(symbols), np.int32)
    for step in reversed(_lyndon_groups(symbols, offsets)):
        order = (step.tiers * len(ranks) + ranks[step.remainders]).argsort()
        ranks[step.members[order]] = step.slots

    positions = np.full(len(symbols), -1)
    positions[ranks[data_positions]] = np.arange(len(data))
    return positions[positions >= 0]


def _lyndon_groups(symbols: np.ndarray, offsets: np.ndarray) -> list[_LyndonStep]:
    """Finalize groups in descending order, extending the prefixes of each group's previous smaller suffixes."""
    groups = _SuffixGroups(symbols, offsets)
    # Pending positions form a linked list. Once finalized, a position's left neighbour is its previous smaller suffix.
    left = np.arange(-1, len(symbols), dtype=np.int32)
    right = np.arange(1, len(symbols) + 1, dtype=np.int32)
    lower_bounds = offsets[:-1] + 2
    upper_bounds = offsets[1:]
    steps = []
    while (active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[active]
        upper_bounds = upper_bounds[active]
        group_ids = groups.ending_at[upper_bounds].astype(np.intp)
        members = groups.members(group_ids)
        sizes = upper_bounds - group_ids

        # Consecutive members repeat the group's Lyndon word and share the same previous smaller suffix.
        predecessors = left[members].astype(np.intp)
        heads, repeats = _run_starts_and_lengths(predecessors[1:] != members[:-1])
        tails = heads + repeats - 1
        parents = predecessors[heads]
        remainders = right[members[tails]]
        right[parents], left[remainders] = remainders, parents
        groups.promote(parents, repeats)

        sort_keys = (
            group_ids.repeat(sizes) + tails.repeat(repeats) - np.arange(len(members))
        )
        steps.append(
            _LyndonStep(
                concat_ranges(group_ids, sizes),
                members,
                sort_keys,
                remainders.repeat(repeats),
            )
        )
        upper_bounds = group_ids
    return steps


class _SuffixGroups:
    """Suffixes grouped by their known prefix. A group's id is its first slot in the suffix array.

    Members are stored in position order in an append-only pool; entries that have changed group are skipped on read.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        num_symbols = len(symbols)
        self.of, self.size, self.ending_at, self.listed_at, self.listed = np.zeros(
            (5, num_symbols + 1), np.int32
        )
        self.pool = np.empty(2 * num_symbols, np.int32)
        self.pool_end = 0

        string_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
        keys, positions = np.divmod(
            np.sort(
                (string_ids * 258 + symbols) * num_symbols + np.arange(num_symbols)
            ),
            num_symbols,
        )
        starts, sizes = _run_starts_and_lengths(keys[1:] != keys[:-1])
        self._open(starts, positions, starts, sizes)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the current members of each group, ordered by position."""
        entry_counts = self.listed[group_ids]
        positions = self.pool[
            concat_ranges(self.listed_at[group_ids], entry_counts)
        ].astype(np.intp)
        return positions[self.of[positions] == group_ids.repeat(entry_counts)]

    def promote(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Move positions into new groups directly after their old ones, ordered by ascending repeat count."""
        keys = self.of[positions].astype(np.intp) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, sizes = _run_starts_and_lengths(keys[1:] != keys[:-1])
        old_group_ids = keys[starts] >> 32
        split_starts, split_counts = _run_starts_and_lengths(
            old_group_ids[1:] != old_group_ids[:-1]
        )
        source_ids = old_group_ids[split_starts]
        remaining = self.size[source_ids] - np.add.reduceat(sizes, split_starts)
        self.size[source_ids] = remaining
        self.ending_at[(source_ids + remaining)[remaining > 0]] = source_ids[
            remaining > 0
        ]
        self._open(
            (source_ids + remaining - starts[split_starts]).repeat(split_counts)
            + starts,
            positions[order],
            starts,
            sizes,
        )

    def _open(
        self,
        group_ids: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[positions] = group_ids.repeat(sizes)
        self.size[group_ids] = self.listed[group_ids] = sizes
        self.ending_at[group_ids + sizes] = group_ids
        self.listed_at[group_ids] = self.pool_end + starts
        self.pool[self.pool_end : self.pool_end + len(positions)] = positions
        self.pool_end += len(positions)


def _run_starts_and_lengths(
    differs_from_next: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in a sequence, given whether each item differs from the next."""
    is_boundary = np.ones(len(differs_from_next) + 2, bool)
    is_boundary[1:-1] = differs_from_next
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
