"""Detect and collapse periodic runs in text, such as the output of a generator stuck in a repetition loop.

A *square* (tandem repeat) is a word sequence immediately followed by a copy of itself. It is *branching* if the next
word breaks the repetition. Its two halves then start suffixes in different children of the longest common prefix
(LCP) interval whose depth equals their length. At most one child covers more than half of an interval, so only the
suffixes of the smaller children are tested (Abouelhoda, Kurtz and Ohlebusch, 2004). Every other square is a rotation
of a branching one, and the rotations of one square merge into a run. Intervals are derived from the LCP array without
building a suffix tree.

Runs never cross documents, so no shuffle is needed. Each task holds the arrays for one megabyte of text, or for a
single longer text, at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName
from fixledger.llm.batches import (
    bounded_slices,
    list_array,
    apply_text_kernel,
    concat_ranges,
    struct_array,
)
from fixledger.llm.frames import with_struct_fields
from fixledger.llm.words import SLICE_BYTES, TokenizedTexts, split_words

_VALUES_PER_BATCH = 1 << 18
_COLLAPSED_SCHEMA = (
    "runs array<struct<start:long,length:long,period:long>>, collapsed string"
)


def collapse_runs(
    docs: DataFrame, text: str = "text", min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add ``runs``, sorted by start and period, and ``collapsed``, the remaining words joined by single spaces.

    A run is a maximal periodic span, described by its 0-based word offset ``start``, its ``length`` and its smallest
    ``period``. It has at least ``min_words`` words and ``min_repeats`` full periods. Runs may overlap or nest, and a
    word is dropped if it lies in any run beyond that run's first period. Words are split on ASCII whitespace and
    compared bytewise. Each text is processed independently and in full. Null and empty texts have no runs and
    collapse to the empty string.
    """
    if min_repeats < 2:
        raise InputError("a run needs at least 2 repeats")
    kernel = partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats)
    return with_struct_fields(
        docs, apply_text_kernel(kernel, _COLLAPSED_SCHEMA, text, SLICE_BYTES)
    )


def most_repeated_run(runs: ColumnOrName = "runs") -> Column:
    """Return the first run with the highest length/period ratio, compared exactly, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _collapse_batch(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words = split_words(texts)
    symbols, text_offsets = _encode_symbols(words)
    starts, lengths, periods = _merge_rotations(symbols, *_branching_squares(symbols))
    selected = np.flatnonzero(lengths >= np.maximum(min_words, min_repeats * periods))
    selected = selected[np.lexsort((periods[selected], starts[selected]))]

    text_indices = np.searchsorted(text_offsets, starts[selected], "right") - 1
    starts = starts[selected] - text_offsets[text_indices]
    lengths = lengths[selected]
    periods = periods[selected]
    word_offsets = words.offsets[text_indices] + starts
    runs = struct_array(start=starts, length=lengths, period=periods)
    return struct_array(
        runs=list_array(np.bincount(text_indices, minlength=len(texts)), runs),
        collapsed=words.without(
            words.covered(word_offsets + periods, word_offsets + lengths)
        ),
    )


def _encode_symbols(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one symbol array and return it with each text's start offset.

    Texts use disjoint alphabets and are delimited by unique sentinels.
    """
    text_indices = words.owners()
    sentinels = np.arange(-len(words.offsets), 0)
    symbols = np.insert(
        text_indices * len(words.vocabulary) + words.ids, words.offsets, sentinels
    )
    return symbols, words.offsets[:-1] + np.arange(1, len(words.offsets))


def _branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset and period of every branching square, sorted by end and then period."""
    ranks = _suffix_ranks(symbols)
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    children = _smaller_children(_lcp_array(symbols, suffix_array, ranks))

    square_keys = [np.zeros(0, np.int64)]
    for batch in bounded_slices(children[1] - children[0], _VALUES_PER_BATCH):
        sizes = children[1, batch] - children[0, batch]
        start, end, parent_start, parent_end, depth = children[:, batch].repeat(
            sizes, axis=1
        )
        positions = suffix_array[concat_ranges(children[0, batch], sizes)]
        for paired_positions in (positions + depth, positions - depth):
            rank = ranks.take(paired_positions, mode="clip")
            is_sibling = (parent_start <= rank) & (rank < start) | (end <= rank) & (
                rank < parent_end
            )
            ends = (
                np.maximum(positions, paired_positions)[is_sibling] + depth[is_sibling]
            )
            square_keys.append(ends * len(symbols) + depth[is_sibling])
    return np.divmod(np.unique(np.concatenate(square_keys)), len(symbols))


def _merge_rotations(
    symbols: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return each run's start, length and smallest period by rotating its last square as far left as possible.

    Among squares with the same end, the shortest is rotated first. Squares contained in its run have a multiple of
    its period and are dropped, which leaves only logarithmically many to rotate.
    """
    runs = [np.zeros((3, 0), np.int64)]
    while len(ends):
        shortest = np.flatnonzero(np.diff(ends, prepend=0))
        end, period = ends[shortest], periods[shortest]
        length = 2 * period + _match_lengths(
            symbols, end - 2 * period - 1, end - period - 1, -1
        )
        runs.append([end - length, length, period])
        is_longer = 2 * periods > length.repeat(np.diff(shortest, append=len(ends)))
        ends = ends[is_longer]
        periods = periods[is_longer]
    return np.hstack(runs)


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    ranks = np.empty(len(symbols), np.int64)
    tied = slots = np.arange(len(symbols))
    keys, prefix_length = symbols, 1
    while len(tied):
        order = keys.argsort()
        tied, keys = tied[order], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[tied] = np.maximum.accumulate(slots * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied, slots = tied[is_tied], slots[is_tied]
        keys = ranks[tied] * len(symbols) + ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return ranks


def _lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix and its predecessor in the suffix array, with a trailing 0.

    If both suffixes are preceded by the same symbol, their match ends where the previous position's does. Only the
    remaining (irreducible) values need direct comparison, which takes O(n log n) steps in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffix_array[ranks - 1]
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return np.append(
        np.maximum.accumulate(match_ends)[suffix_array] - suffix_array, 0
    ).astype(np.int32)


def _smaller_children(lcp: np.ndarray) -> np.ndarray:
    """Return the bounds, parent bounds and parent depth of each LCP interval that covers at most half of its parent."""
    splits = np.flatnonzero(lcp).astype(np.int32)
    depths, last = lcp[splits], len(lcp) - 1
    prev_split, start = (
        _previous_index_below(lcp, splits - 1, limits)
        for limits in (depths + 1, depths)
    )
    next_split, end = (
        last - _previous_index_below(lcp[::-1], last - splits - 1, limits)
        for limits in (depths + 1, depths)
    )

    def select_smaller(
        child_start: np.ndarray, child_end: np.ndarray, is_child: np.ndarray | bool
    ) -> np.ndarray:
        mask = is_child & (child_end - child_start <= (end - start) // 2)
        return np.stack(
            [column[mask] for column in (child_start, child_end, start, end, depths)]
        )

    # Each split point ends a child interval, and the parent's last split point also starts one.
    return np.hstack(
        [
            select_smaller(prev_split, splits, True),
            select_smaller(splits, end, next_split == end),
        ]
    )


def _previous_index_below(
    values: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the last index at or before each position whose value is below its limit, recursing on pairwise minima."""
    indices = positions - (positions % 2 & (values[positions] >= limits))
    unresolved = np.flatnonzero(values[indices] >= limits)
    if len(unresolved):
        minima = np.minimum(values[:-1:2], values[1::2])
        pair_indices = _previous_index_below(
            minima, indices[unresolved] // 2 - 1, limits[unresolved]
        )
        indices[unresolved] = 2 * pair_indices + (
            values[2 * pair_indices + 1] < limits[unresolved]
        )
    return indices


def _match_lengths(
    symbols: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length in ``direction`` for each pair of distinct positions, comparing growing blocks."""
    lengths, active, offset = (
        np.zeros(len(starts_a), np.int64),
        np.arange(len(starts_a)),
        0,
    )
    while len(active):
        width = max(1, min(offset, _VALUES_PER_BATCH // len(active)))
        steps = direction * np.arange(offset, offset + width)
        block_a, block_b = (
            symbols.take(starts[active, None] + steps, mode="clip")
            for starts in (starts_a, starts_b)
        )
        is_mismatch = block_a != block_b
        lengths[active] = offset + is_mismatch.argmax(axis=1)
        active, offset = active[~is_mismatch.any(axis=1)], offset + width
    return lengths
