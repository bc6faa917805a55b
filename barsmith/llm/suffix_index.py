"""Duplicate window detection within a text block, using its suffix array and Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by the breadth-first interval expansion of Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013), stopping at
a maximum prefix length.
"""

import numpy as np


def first_occurrences(
    data: np.ndarray, start_mask: np.ndarray, window: int
) -> np.ndarray:
    """Filter ``start_mask`` to the first selected position of each distinct ``window``-byte substring."""
    suffix_array, lcp = build_suffix_and_lcp_arrays(data, window)
    is_candidate = np.append(start_mask, False)[suffix_array]
    positions = suffix_array[is_candidate]
    group_ids = np.cumsum(lcp < window)[is_candidate]
    is_first = np.zeros(len(data), bool)
    is_first[
        np.minimum.reduceat(positions, np.flatnonzero(np.diff(group_ids, prepend=0)))
    ] = True
    return is_first


def build_suffix_and_lcp_arrays(
    data: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``max_lcp`` bytes, and the LCP array capped at ``max_lcp``.

    The empty suffix sorts first. Iteration ``length`` extends the previous iteration's intervals one byte to the left.
    A newly found boundary separates two suffixes whose LCP is exactly ``length``, and only the interval ending there
    needs to be extended again. Boundaries not found within ``max_lcp`` iterations lie inside repeats.
    """
    byte_ranks = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols = np.append(byte_ranks[data], 0)
    suffix_array = _sort_suffixes(symbols, max_lcp)
    levels = _wavelet_matrix(symbols[suffix_array - 1].astype(np.uint16))
    lcp = np.full(len(symbols) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, -1]] = 0
    low = np.array([0], np.int32)
    high = np.array([len(symbols)], np.int32)
    for length in range(max_lcp):
        low, high = _extend_backward(levels, low, high)
        is_new_boundary = lcp[high] == max_lcp
        low = low[is_new_boundary]
        high = high[is_new_boundary]
        if not len(high):
            break
        lcp[high] = length
    return suffix_array, lcp[:-1]


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes with a prefix doubling variant that packs as many ranks as fit into each iteration's sort key."""
    ranks = symbols.copy()
    prefix_length = 1
    num_symbols = len(symbols)
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        sort_keys = np.zeros(num_symbols, np.int64)
        for i in range(63 // bits_per_rank):
            shifted_ranks = ranks[i * prefix_length :]
            sort_keys <<= bits_per_rank
            sort_keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(sort_keys)
        prefix_length *= 63 // bits_per_rank
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(sort_keys[order], prepend=0) != 0)


def _wavelet_matrix(bwt: np.ndarray) -> list[np.ndarray]:
    """Return the prefix counts of zero bits at each level, least significant bit first, in radix sort order."""
    levels = []
    for bit in range(int(bwt.max()).bit_length()):
        is_zero = (bwt & (1 << bit)) == 0
        levels.append(np.cumsum(np.append(False, is_zero), dtype=np.int32))
        bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])
    return levels


def _extend_backward(
    levels: list[np.ndarray], low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each suffix array interval to the left by every symbol and return the non-empty intervals.

    The wavelet matrix levels stably sort the BWT by symbol, which is the last-to-first (LF) mapping.
    """
    for zero_counts in levels:
        low_rank = zero_counts.take(low)
        high_rank = zero_counts.take(high)
        total_zeros = zero_counts[-1]
        low = np.concatenate([low_rank, total_zeros + low - low_rank])
        high = np.concatenate([high_rank, total_zeros + high - high_rank])
        non_empty = np.flatnonzero(low < high)
        low = low.take(non_empty)
        high = high.take(non_empty)
    return low, high
