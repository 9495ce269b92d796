"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted longest common prefix (LCP) arrays.

A suffix is S-type if it sorts before the next suffix in the text, and L-type otherwise. An S-type suffix that follows
an L-type one is leftmost S-type (LMS). Once the LMS suffixes are sorted, two passes induce the order of all the others.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crawlrisk.llm.ragged import Ragged, concat_ranges, find_run_starts

_EMPTY = -1
# Each pass processes runs of filled slots with vectorized operations. Shorter runs are faster in a scalar loop.
_MIN_VECTORIZED_RUN = 192
_MAX_RUN_LENGTH = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return _sais(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in `suffix_array`.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the other
    (irreducible) pairs are compared, and their lengths sum to O(n log n) (Karkkainen, Manzini and Puglisi, 2009).
    """
    n = len(data)
    predecessors = np.empty(n, np.int64)
    predecessors[suffix_array] = np.append(n, suffix_array)[:n]
    preceding_bytes = np.append(np.int16(-1), data)
    irreducible = np.flatnonzero(preceding_bytes[:n] != preceding_bytes[predecessors])
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _compute_lcp_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n)


def _sais(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from LMS suffixes sorted only by their first symbol is enough to sort the LMS substrings.
    partial_order = _induced_sort(
        symbols, is_s_type, lms_positions[_stable_argsort(symbols[lms_positions])]
    )
    substring_order = (np.cumsum(is_lms) - 1)[
        partial_order.compress(is_lms[partial_order])
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    suffix_order = substring_order if ranks.max() == len(ranks) - 1 else _sais(ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[suffix_order])


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of equal symbols, the symbol after the run determines the type."""
    run_starts = find_run_starts(symbols)
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True),
        np.diff(run_starts, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Return, in text order, the dense rank of each LMS substring, which runs from one LMS position to the next."""
    starts = lms_positions[substring_order]
    lengths = np.diff(lms_positions, append=len(symbols) - 1)[substring_order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left, right = (
        Ragged.from_ranges(symbols, starts[rows], lengths[rows])
        for rows in (same_length, same_length + 1)
    )
    is_new_rank = np.ones(len(lms_positions), bool)
    is_new_rank[same_length + 1] = left.sums(left.values != right.values) > 0
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[substring_order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes in a forward pass, then the S-type suffixes in a backward pass."""
    forward_order = _induce_pass(symbols, ~is_s_type, lms_positions)
    is_pending = np.append(is_s_type[:-1], False)
    return _induce_pass(
        symbols.max() - symbols,
        is_pending,
        forward_order.compress(~is_pending[forward_order])[::-1],
    )[::-1]


def _induce_pass(
    buckets: np.ndarray, is_pending: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Merge the pending suffixes into the sorted `seeds`, inserting each at the head of its bucket.

    Slots are scanned in order, and each suffix inserts its predecessor in the text if that one is pending.
    """
    # For each suffix, its predecessor's bucket plus 1, or 0 if there is nothing to insert.
    target_buckets = np.append(np.int32(0), (buckets + 1) * is_pending)
    seed_buckets = buckets[seeds] + 1
    pending_counts = np.bincount(target_buckets, minlength=buckets.max() + 2)
    pending_counts[0] = 0
    bucket_sizes = pending_counts + np.bincount(
        seed_buckets, minlength=len(pending_counts)
    )
    bucket_heads = np.cumsum(bucket_sizes) - bucket_sizes
    slots = np.full(bucket_sizes.sum(), _EMPTY)
    slots[np.cumsum(pending_counts)[seed_buckets] + np.arange(len(seeds))] = seeds

    offset, lookahead = 0, _MAX_RUN_LENGTH
    while offset < len(slots):
        run = slots[offset : offset + lookahead]
        first_empty = int(run.argmin())
        n_filled = first_empty if run[first_empty] == _EMPTY else len(run)
        if n_filled >= _MIN_VECTORIZED_RUN:
            _place_vectorized(run[:n_filled], target_buckets, bucket_heads, slots)
        else:
            n_filled = _MIN_VECTORIZED_RUN
            _place_sequential(
                run[:n_filled].data, target_buckets.data, bucket_heads.data, slots.data
            )
        offset = offset + n_filled
        lookahead = min(8 * n_filled, _MAX_RUN_LENGTH)
    return slots


def _place_sequential(
    run: memoryview,
    target_buckets: memoryview,
    bucket_heads: memoryview,
    slots: memoryview,
) -> None:
    """Insert predecessors one at a time. `run` is a view of `slots`, and each slot is filled before it is read."""
    for suffix in run:
        if bucket := target_buckets[suffix]:
            slot = bucket_heads[bucket]
            slots[slot], bucket_heads[bucket] = suffix - 1, slot + 1


def _place_vectorized(
    run: np.ndarray,
    target_buckets: np.ndarray,
    bucket_heads: np.ndarray,
    slots: np.ndarray,
) -> None:
    run = run.compress(target_buckets.take(run) > 0)
    buckets = target_buckets.take(run)
    order = _stable_argsort(buckets)
    group_starts = find_run_starts(buckets.take(order))
    unique_buckets = buckets[order[group_starts]]
    counts = np.append(group_starts[1:], len(order)) - group_starts
    slots[concat_ranges(bucket_heads[unique_buckets], counts)] = run.take(order) - 1
    bucket_heads[unique_buckets] += counts


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort`, using radix sort for small keys and packed (key, index) integers otherwise."""
    if (max_key := keys.max(initial=0)) < 1 << 16:
        return keys.astype(np.min_scalar_type(max_key)).argsort(kind="stable")
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _compute_lcp_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing windows that double in width."""
    max_lengths = len(data) - np.maximum(left, right)
    padded = np.pad(data, (0, len(data) + 16))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    width = 16
    while len(active_pairs):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left[active_pairs] + offset]
            != windows[right[active_pairs] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active_pairs)), first_mismatch]
        lengths[active_pairs] = offset + np.where(has_mismatch, first_mismatch, width)
        offset, width = offset + width, 2 * width
        active_pairs = active_pairs[
            ~has_mismatch & (offset < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
