"""Build one shard's suffix array and permuted longest common prefix (PLCP) array.

Implements SA-IS induced sorting (Nong, Zhang and Chan, 2009) and the irreducible LCP algorithm
(Kärkkäinen, Manzini and Puglisi, 2009), with most steps vectorised in NumPy.
"""

import numpy as np

from waybill.llm.arrays import (
    sliding_uint64,
    concat_ranges,
    find_runs,
    sort_with_indices,
)

_MIN_BULK_SIZE = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic suffix order."""
    symbols = np.zeros(len(text) + 1, np.int32)
    symbols[:-1] = text
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding one in `order`.

    A value is reducible when both suffixes continue the pair from the previous position, and then
    equals the previous value minus one. Only irreducible pairs are compared.
    """
    size = len(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (np.diff(predecessors) != 1) | (
        text != text.take(predecessors, mode="clip")
    )[:-1]
    irreducible = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    bucket_sizes = np.bincount(symbols)
    if bucket_sizes.max() == 1:
        order = np.empty_like(symbols)
        order[np.cumsum(bucket_sizes)[symbols] - 1] = np.arange(len(symbols))
        return order

    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(symbols, is_s_type, bucket_sizes)

    substring_order = buckets.induce(
        lms_positions[sort_with_indices(symbols[lms_positions])[1]]
    )
    lms_indices = np.cumsum(is_lms, dtype=np.int32) - 1
    reduced_text = _rank_lms_substrings(
        symbols, lms_positions, lms_indices[substring_order[is_lms[substring_order]]]
    )
    return buckets.induce(lms_positions[_sort_suffixes(reduced_text)])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has one type."""
    starts, lengths = find_runs(symbols)
    return np.repeat(np.append(np.diff(symbols[starts]) > 0, True), lengths)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each leftmost S-type (LMS) substring."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    first_symbols = symbols[starts]
    is_new_rank = (lengths[1:] != lengths[:-1]) | (
        first_symbols[1:] != first_symbols[:-1]
    )
    ties = np.flatnonzero(~is_new_rank)
    tail_lengths = lengths[ties] - 1
    positions = concat_ranges(starts[ties] + 1, tail_lengths)
    is_mismatch = (
        symbols[positions]
        != symbols[positions + np.repeat(np.diff(starts)[ties], tail_lengths)]
    )
    is_new_rank[np.repeat(ties, tail_lengths)[is_mismatch]] = True
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[lms_order[1:]] = np.cumsum(is_new_rank)
    return ranks


class _Buckets:
    """Suffix array buckets by first symbol, each holding L-type suffixes followed by S-type ones."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray, sizes: np.ndarray):
        self._symbols = symbols
        self._sizes = sizes
        self._ends = np.cumsum(sizes)
        s_type_counts = np.bincount(symbols[is_s_type], minlength=len(sizes))
        type_counts = np.column_stack([sizes - s_type_counts, s_type_counts]).ravel()
        self._holds_smaller = np.repeat(np.tile([False, True], len(sizes)), type_counts)
        # Nothing is induced into bucket 0, so 0 can mark a predecessor of the other type.
        self._larger_before = np.roll(symbols * ~is_s_type, 1)
        self._smaller_before = np.roll(symbols * is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        order = np.zeros_like(self._symbols)
        counts = np.bincount(self._symbols[lms_suffixes], minlength=len(self._sizes))
        order[concat_ranges(self._ends - counts, counts)] = lms_suffixes
        _induce_sort(
            order, ~self._holds_smaller, self._ends - self._sizes, self._larger_before
        )
        reversed_order = order[::-1].copy()
        _induce_sort(
            reversed_order,
            self._holds_smaller[::-1],
            len(order) - self._ends,
            self._smaller_before,
        )
        return reversed_order[::-1].copy()


def _induce_sort(
    order: np.ndarray,
    is_pending: np.ndarray,
    heads: np.ndarray,
    predecessor_buckets: np.ndarray,
) -> None:
    """Scan `order` and insert each suffix's predecessor at the head of its bucket, in place.

    Slots before the next pending one are final, so they are processed in one vectorised step.
    Short ranges use a plain loop, which is faster.
    """
    flags = bytearray(is_pending.tobytes() + b"\1")
    pending = np.frombuffer(flags, np.uint8)
    slot_view, head_view, bucket_view = map(
        memoryview, (order, heads, predecessor_buckets)
    )
    start = 0
    while start < len(order):
        stop = flags.find(1, start)
        if stop - start < _MIN_BULK_SIZE:
            stop = start + _MIN_BULK_SIZE
            for suffix in slot_view[start:stop]:
                if bucket := bucket_view[suffix]:
                    slot = head_view[bucket]
                    slot_view[slot], head_view[bucket], flags[slot] = (
                        suffix - 1,
                        slot + 1,
                        0,
                    )
        else:
            buckets = predecessor_buckets.take(order[start:stop])
            source_offsets = buckets.nonzero()[0]
            buckets, sort_indices = sort_with_indices(buckets[source_offsets])
            run_starts, counts = find_runs(buckets)
            target_buckets = buckets[run_starts]
            slots = concat_ranges(heads[target_buckets], counts)
            order[slots], pending[slots] = (
                order[start + source_offsets[sort_indices]] - 1,
                0,
            )
            heads[target_buckets] += counts
        start = stop


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix pair, doubling the compared length each iteration."""
    words = sliding_uint64(text).copy()
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    bytes_compared = 0
    while len(active_pairs):
        offsets = np.arange(bytes_compared, max(2 * bytes_compared, 8), 8)
        diff_words = words.take(left[active_pairs, None] + offsets, mode="clip")
        diff_words ^= words.take(right[active_pairs, None] + offsets, mode="clip")
        first_mismatch = (diff_words != 0).argmax(axis=1)
        diff_bits = diff_words[np.arange(len(first_mismatch)), first_mismatch]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        bytes_compared = offsets[-1] + 8
        lengths[active_pairs] = np.where(
            diff_bits == 0, bytes_compared, offsets[first_mismatch] + equal_bytes
        )
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > bytes_compared)
        ]
    return np.minimum(lengths, max_lengths)
