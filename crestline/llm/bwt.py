"""Find repeated substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The LCP array is built following Beller, Gog, Ohlebusch and Schnattinger, "Computing the Longest
Common Prefix Array Based on the Burrows-Wheeler Transform" (2013): the intervals of all substrings
of a given length are extended backwards by one symbol, and each new interval boundary gets that
length as its LCP value. Lengths are visited in increasing order, so the search can stop at the
target length.
"""

import numpy as np

from crestline.llm.batches import concat_ranges


def find_repeated_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start a repeated substring of ``length`` bytes.

    A substring is repeated if the weights of its start positions sum to more than 1. Positions
    with weight 0 are ignored. The last ``length - 1`` positions must have weight 0.
    """
    suffixes = build_suffix_array(data, length)
    substring_ids = np.cumsum(build_lcp_array(data, suffixes, length) < length)[1:]
    suffixes = suffixes[1:]
    is_repeated = np.empty(len(data), dtype=bool)
    is_repeated[suffixes] = (np.bincount(substring_ids, weights[suffixes]) > 1)[
        substring_ids
    ]
    return is_repeated & (weights > 0)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` bytes, empty suffix first.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(data) + 1
    keys, sorted_depth = _pack_leading_symbols(data)
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    ranks = np.empty(size, np.int32)
    positions = np.arange(size)
    tied_suffixes = suffixes
    while True:
        is_group_start = np.ones(len(positions) + 1, dtype=bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_ranks = np.maximum.accumulate(positions * is_group_start[:-1])
        ranks[tied_suffixes] = group_ranks
        tied_indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if sorted_depth >= depth or not len(tied_indices):
            return suffixes
        positions = positions[tied_indices]
        tied_suffixes = tied_suffixes[tied_indices]
        keys = group_ranks[tied_indices] * size + ranks[tied_suffixes + sorted_depth]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        tied_suffixes = tied_suffixes[order]
        suffixes[positions] = tied_suffixes
        sorted_depth *= 2


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, up to ``max_lcp``."""
    size = len(suffixes)
    bwt = np.insert(data.astype(np.uint16) + 1, 0, 0)[suffixes]
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence, next_occurrence = _find_same_symbol_neighbours(bwt, symbol_order)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last occurrence in an interval map to the bounds of a new interval.
        # New intervals are disjoint, so sorting starts and ends independently pairs them up.
        mapped_rows = lf_mapping[rows]
        starts = np.sort(mapped_rows[prev_occurrence[rows] < np.repeat(starts, widths)])
        ends = (
            np.sort(mapped_rows[next_occurrence[rows] >= np.repeat(ends, widths)]) + 1
        )
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]


def _pack_leading_symbols(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's leading symbols packed into a 64-bit sort key, and the symbol count."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint64)
    bits_per_symbol = max(int(codes[-1]).bit_length(), 1)
    keys = np.append(codes[data], np.uint64(0))
    symbol_count = 1
    while 2 * symbol_count * bits_per_symbol <= 64:
        extended_keys = keys << np.uint64(symbol_count * bits_per_symbol)
        extended_keys[:-symbol_count] |= keys[symbol_count:]
        keys = extended_keys
        symbol_count = 2 * symbol_count
    return keys, symbol_count


def _find_same_symbol_neighbours(
    bwt: np.ndarray, symbol_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's previous and next row with the same symbol; -1 and ``len(bwt)`` if none."""
    size = len(bwt)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[symbol_order[1:]], next_occurrence[symbol_order[:-1]] = (
        symbol_order[:-1],
        symbol_order[1:],
    )
    bucket_offsets = np.cumsum(np.bincount(bwt))[:-1]
    (
        prev_occurrence[symbol_order[bucket_offsets]],
        next_occurrence[symbol_order[bucket_offsets - 1]],
    ) = (-1, size)
    return prev_occurrence, next_occurrence
