"""Suffix array construction by prefix doubling (Manber and Myers; Larsson and Sadakane), and repeat detection."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with the next.

    The last symbol must be a unique sentinel. Each pass doubles the compared prefix length and sorts only the suffixes
    that are still tied, so typical text takes about two passes and the most repetitive text takes O(log n).
    """
    count = len(symbols)
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    tied = np.arange(count)
    rank = np.empty(count, np.int32)
    # Two suffixes have the same rank in ranks_by_level[k] if they share their first 2^k symbols.
    ranks_by_level = []
    while len(tied):
        is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_run_start[:-1], tied, 0)
        )
        tied = tied[~(is_run_start[:-1] & is_run_start[1:])]
        starts = suffix_array[tied]
        keys = (
            rank[starts].astype(np.int64) * count
            + rank[starts + (1 << len(ranks_by_level))]
        )
        sort_order = np.argsort(keys)
        keys, suffix_array[tied] = keys[sort_order], starts[sort_order]
        ranks_by_level.append(rank.copy())

    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level in reversed(range(len(ranks_by_level) - 1)):
        matches = np.flatnonzero(
            ranks_by_level[level].take(left) == ranks_by_level[level].take(right)
        )
        left[matches] += 1 << level
        right[matches] += 1 << level
    return suffix_array, left - suffix_array[:-1]


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeated substring not contained in a longer one, ordered by start.

    The depth of the deepest LCP interval containing a suffix is the greater of its two adjacent LCP values. This is
    the longest repeat at that start, and it cannot be extended left unless the repeat one symbol earlier is longer.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    starts = np.flatnonzero(
        repeat_lengths >= np.maximum(np.append(0, repeat_lengths[:-1]), 1)
    )
    return starts, repeat_lengths[starts]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Both ``starts`` and ``ends`` must be in ascending order."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
