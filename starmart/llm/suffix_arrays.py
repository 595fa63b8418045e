"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences that end in a unique sentinel."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling on the suffixes still tied."""
    size = len(symbols)
    suffix_order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffix_order[tied_indices][key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_order[tied_indices], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied_indices * is_group_start[:-1]
        )
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_indices = tied_indices[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_order


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_order` with its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Any other pair's LCP is one less than that of the
    pair that starts one position earlier (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array").
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffix_order)
    predecessors[suffix_order] = np.roll(suffix_order, 1)
    needs_comparison = (symbols[positions - 1] != symbols[predecessors - 1]) & (
        symbols == symbols[predecessors]
    )
    match_ends = positions.copy()
    match_ends[needs_comparison] += _match_lengths(
        symbols, positions[needs_comparison], predecessors[needs_comparison]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_order]


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval that contains the position's suffix.
    """
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    lengths = np.empty_like(lcp)
    lengths[suffix_order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, window_size = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        2,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(window_size)
        mismatches = np.not_equal(
            *(
                symbols.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            )
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), window_size
        )
        active, window_size = active[~has_mismatch], 2 * window_size
    return lengths
