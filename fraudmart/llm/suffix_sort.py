"""Fixed-depth two-stage suffix sorting (Itoh and Tanaka, 1999) and LCP array construction.

Input bytes must be padded with at least ``depth`` trailing zeros to keep comparisons in bounds.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fraudmart.llm.arrays import mark_run_starts, sizes_to_offsets, concat_ranges

_COMPARE_BATCH_SIZE = 1 << 12


def sort_suffixes(data: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions selected by ``mask``, sorted by their first ``depth`` bytes.

    Only S-type suffixes, which are smaller than their successors, are sorted by comparison. The
    order of L-type suffixes is induced from their successors in one scan of the first-byte buckets.
    """
    run_starts = np.flatnonzero(mark_run_starts(data))
    run_lengths = np.diff(run_starts, append=len(data))
    symbols = data[run_starts]
    is_l_type = np.repeat(np.append(symbols[:-1] > symbols[1:], False), run_lengths)
    extended_mask = _with_successors(mask, is_l_type)

    # Within a bucket, L-type suffixes come first because they are smaller than S-type suffixes.
    s_positions = np.flatnonzero(extended_mask & ~is_l_type)
    is_induced = extended_mask & is_l_type
    s_counts = np.bincount(data[s_positions], minlength=256)
    l_counts = np.bincount(data[is_induced], minlength=256)
    bucket_offsets = sizes_to_offsets(s_counts + l_counts)
    suffix_array = np.empty(bucket_offsets[-1], np.int64)

    prefixes = sliding_window_view(data, depth)[s_positions].view(f"S{depth}").ravel()
    suffix_array[concat_ranges(bucket_offsets[:-1] + l_counts, s_counts)] = s_positions[
        np.argsort(prefixes)
    ]
    _induced_sort(suffix_array, bucket_offsets, data, is_induced)
    return suffix_array[mask[suffix_array]]


def _with_successors(mask: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
    """Return ``mask`` extended to include, transitively, each selected L-type suffix's successor."""
    gap_starts = np.flatnonzero(mask[:-1] & is_l_type[:-1] & ~mask[1:])
    s_positions = np.flatnonzero(~is_l_type)
    extended = mask.copy()
    extended[
        concat_ranges(
            gap_starts + 1,
            s_positions[np.searchsorted(s_positions, gap_starts)] - gap_starts,
        )
    ] = True
    return extended


def _induced_sort(
    suffix_array: np.ndarray,
    bucket_offsets: np.ndarray,
    data: np.ndarray,
    is_induced: np.ndarray,
) -> None:
    """Scan buckets in ascending order, appending each L-type predecessor to its first-byte bucket."""
    # For each position, count the immediately preceding suffixes induced into the same bucket.
    chain_starts = np.flatnonzero(mark_run_starts(data) | ~np.roll(is_induced, 1))
    chain_lengths = concat_ranges(0, np.diff(chain_starts, append=len(data)))
    bucket_heads = bucket_offsets[:-1].copy()
    for symbol in np.flatnonzero(np.diff(bucket_offsets)):
        # A run of equal bytes induces into the current bucket one position per pass, so vectorize
        # all of those passes.
        head = bucket_heads[symbol]
        seeds = suffix_array[bucket_offsets[symbol] : head]
        steps = concat_ranges(1, chain_lengths[seeds])
        run_suffixes = np.repeat(seeds, chain_lengths[seeds]) - steps
        suffix_array[head : head + len(steps)] = run_suffixes[
            np.argsort(steps, kind="stable")
        ]

        predecessors = (
            suffix_array[bucket_offsets[symbol] : bucket_offsets[symbol + 1]] - 1
        )
        predecessors = predecessors[
            is_induced[predecessors] & (data[predecessors] > symbol)
        ]
        counts = np.bincount(data[predecessors], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        bucket_heads += counts


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    prefixes = sliding_window_view(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _COMPARE_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + _COMPARE_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARE_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp
