"""In-memory suffix arrays for a single task: construction, LCP arrays and pattern search."""

import numpy as np

from dealmill.llm.arrays import run_start_mask, concat_ranges


def _sort_with_positions(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, ...]:
    """Sort keys with their positions, packing each pair into one integer for speed if it fits."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    packed = keys << position_bits
    packed |= positions
    packed.sort()
    return packed >> position_bits, packed & (2**position_bits - 1)


def build_suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    ``text`` must contain small integers and end with a unique 0 sentinel. If ``depth`` is set,
    suffixes that share their first ``depth`` symbols may appear in any order.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    position_bits = size.bit_length()
    prefix_length = max((63 - position_bits) // symbol_bits, 1)
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    rows = suffixes = np.arange(size)
    while True:
        keys, suffixes = _sort_with_positions(keys, suffixes, position_bits)
        suffix_array[rows] = suffixes
        is_group_start = run_start_mask(keys)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied) or prefix_length >= (depth or size):
            return suffix_array
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            rank[suffixes].astype(np.int64) << position_bits
            | rank[suffixes + prefix_length]
        )
        prefix_length *= 2


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from a Burrows-Wheeler transform.

    Each entry is a row's common prefix length with the previous row, capped at ``max_lcp``.

    Rows with the same prefix form an interval. Extending the intervals of all length-n strings
    backwards by one symbol gives those of length n + 1. The first time such an interval ends at a
    row, the next row has an LCP of exactly n. Values are therefore found in increasing order, so
    the search can stop at ``max_lcp`` (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    is_new_symbol = run_start_mask(bwt[symbol_order])
    prev_occurrence = np.empty(size, np.int32)
    next_occurrence = np.empty(size, np.int32)
    prev_occurrence[symbol_order] = np.where(
        is_new_symbol, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # A symbol's first and last rows in an interval map to the bounds of the extended interval.
        # Extended intervals are disjoint, so sorting starts and ends separately keeps them paired.
        first_indices = np.flatnonzero(prev_occurrence[rows] < np.repeat(starts, sizes))
        last_indices = np.flatnonzero(next_occurrence[rows] >= np.repeat(ends, sizes))
        starts = np.sort(lf_mapping[rows[first_indices]])
        ends = np.sort(lf_mapping[rows[last_indices]]) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


def find_patterns(
    text: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``patterns``, return the range of ``suffix_array`` that has it as a prefix.

    All patterns are searched at once. Each symbol narrows the range with two binary searches.
    """
    alphabet_size = int(max(text.max(), patterns.max())) + 1
    padded = np.pad(text, (0, patterns.shape[1]))
    rows = np.arange(len(suffix_array))
    starts = np.zeros(len(patterns), np.int64)
    ends = np.full(len(patterns), len(suffix_array))
    range_start = np.zeros(len(suffix_array), np.int64)
    for offset in range(patterns.shape[1]):
        # Combining each row's current range start with its next symbol gives globally sorted keys.
        keys = range_start * alphabet_size + padded[suffix_array + offset]
        active = np.flatnonzero((lengths > offset) & (starts < ends))
        search_keys = starts[active] * alphabet_size + patterns[active, offset]
        starts[active], ends[active] = keys.searchsorted(
            search_keys
        ), keys.searchsorted(search_keys, "right")
        range_start = np.maximum.accumulate(rows * run_start_mask(keys))
    return starts, ends
