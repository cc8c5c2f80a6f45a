"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Suffixes are sorted with SA-IS induced sorting (Nong, Zhang and Chan, 2009). The PLCP construction
follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np

from quoteloom.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges, run_bounds

_PENDING = -1


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return True for each S-type suffix (smaller than the next) and False for each L-type."""
    runs = run_bounds(symbols)
    run_symbols = symbols[runs[:-1]]
    return np.repeat(np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(runs))


def _append_to_buckets(
    suffix_array: np.ndarray,
    suffixes: np.ndarray,
    symbols: np.ndarray,
    next_slots: np.ndarray,
) -> None:
    """Append each suffix to the bucket for its first symbol, preserving input order."""
    sort_keys = symbols[suffixes].astype(np.int64) << 32 | np.arange(len(suffixes))
    sort_keys.sort()
    buckets = sort_keys >> 32
    runs = run_bounds(buckets)
    buckets = buckets[runs[:-1]]
    sizes = runs[1:] - runs[:-1]
    slots = np.repeat(next_slots[buckets] - runs[:-1], sizes) + np.arange(len(suffixes))
    suffix_array[slots] = suffixes[sort_keys & 0xFFFFFFFF]
    next_slots[buckets] += sizes


def _induce_sort(
    suffix_array: np.ndarray,
    symbols: np.ndarray,
    is_target_type: np.ndarray,
    next_slots: np.ndarray,
) -> None:
    """Scan ``suffix_array`` once, inserting each suffix's predecessor if it has the target type.

    Suffixes before the next pending slot are independent, so they are processed as one batch.
    """
    has_target_predecessor = np.append(False, is_target_type[:-1])
    cursor, lookahead = 0, 64
    while cursor < len(suffix_array):
        ready = suffix_array[cursor : cursor + lookahead]
        if ready[first_pending := ready.argmin()] == _PENDING:
            ready = ready[:first_pending]
        cursor = cursor + len(ready)
        lookahead = 4 * len(ready) + 1024
        _append_to_buckets(
            suffix_array, ready[has_target_predecessor[ready]] - 1, symbols, next_slots
        )


def _rank_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Dense-rank the LMS substrings between consecutive ``starts``, given their sort order."""
    sizes = (np.diff(starts, append=starts[-1]) + 1)[lms_order]
    starts = starts[lms_order]
    is_new_rank = np.append(False, sizes[1:] != sizes[:-1])
    tied = np.flatnonzero(~is_new_rank)[1:]
    current, previous = (
        symbols[concat_ranges(starts[tied - lag], sizes[tied])] for lag in (0, 1)
    )
    is_new_rank[tied] = (
        RaggedArray(current != previous, sizes_to_bounds(sizes[tied])).sums() > 0
    )
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_order] = np.cumsum(is_new_rank)
    return ranks


def _sais(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more ``symbols``, which must end in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
    is_s_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    bucket_bounds = sizes_to_bounds(sizes)[::2]

    def induce_from_lms(lms_suffixes: np.ndarray) -> np.ndarray:
        # Suffix 0 has no predecessor, so it is a safe placeholder in slots the first scan skips.
        suffix_array = np.where(is_s_slot, 0, _PENDING)
        _append_to_buckets(
            suffix_array[::-1],
            lms_suffixes[::-1],
            symbols,
            len(suffix_array) - bucket_bounds[1:],
        )
        _induce_sort(suffix_array, symbols, ~is_s_type, bucket_bounds[:-1].copy())
        suffix_array[1:][is_s_slot[1:]] = _PENDING
        _induce_sort(
            suffix_array[::-1],
            symbols,
            is_s_type,
            len(suffix_array) - bucket_bounds[1:],
        )
        return suffix_array

    initial_order = induce_from_lms(lms_positions)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks.max() + 1 < len(ranks):
        lms_order = _sais(ranks)
    return induce_from_lms(lms_positions[lms_order])


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes in lexicographic byte order."""
    symbols = np.append(np.frombuffer(text, np.uint8).astype(np.int16) + 1, np.int16(0))
    return _sais(symbols)[1:] if text else np.empty(0, np.int64)


def build_plcp_array(text: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, indexed by text position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) suffixes are compared, eight bytes at a time.
    """
    size, padded = len(text), text + bytes(8)
    data = np.frombuffer(padded, np.uint8)
    uint64_windows = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    irreducible = (predecessors == 0) | (predecessors == size) | (np.arange(size) == 0)
    irreducible[1:] |= data[: max(size - 1, 0)] != data[predecessors[1:] - 1]

    plcp = np.zeros(size, np.int64)
    active = np.flatnonzero(irreducible)
    while len(active):
        left = active + plcp[active]
        right = predecessors[active] + plcp[active]
        diff_bits = uint64_windows[left] ^ uint64_windows[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        plcp[active] += step
        active = active[step == 8]
    return np.maximum.accumulate(plcp + np.arange(size)) - np.arange(size)
