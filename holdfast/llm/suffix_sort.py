"""Suffix sorting with hash-based comparisons.

Polynomial prefix hashes test two substrings of a buffer for equality in constant time. A binary search over the
length then finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. Merge
sort uses this logarithmic-time comparison. The result is verified against the raw bytes, so a hash collision
affects only the running time.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import concat_ranges

HASH_BASE = 0x9E3779B97F4A7C15
_HEAD_BYTES = 8
_MERGE_TILE_SIZE = 16
_VERIFIED_BYTES = 1 << 20


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base**1`` through ``base**count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, base_powers: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix, starting with the empty one, given :func:`powers` of the base."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * base_powers[: len(data)], out=hashes[1:])
    return hashes


class ByteComparator:
    """Vectorized comparison of suffix pairs on their first ``depth`` bytes. Every suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth = data, depth
        padded = np.append(data, np.zeros(_HEAD_BYTES, np.uint8))
        heads = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
        self._heads = heads >> 8 * max(_HEAD_BYTES - depth, 0)

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, capped at ``depth``."""
        windows = sliding_window_view(self.data, self.depth)
        lcp = np.zeros(len(left), np.int64)
        batch_size = _VERIFIED_BYTES // self.depth + 1
        for i in range(0, len(left), batch_size):
            lcp[i : i + batch_size] = (
                windows[left[i : i + batch_size]] != windows[right[i : i + batch_size]]
            ).argmax(axis=1)
        return np.where(
            self.data[left + lcp] == self.data[right + lcp], self.depth, lcp
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each left suffix is ``<=`` the right one, and whether they are equal."""
        left_heads = self._heads[left]
        right_heads = self._heads[right]
        is_ordered = left_heads <= right_heads
        is_equal = left_heads == right_heads
        ties = np.flatnonzero(is_equal)
        if len(ties):
            left, right = left[ties], right[ties]
            lcp = self.extension(left, right)
            compare_offset = np.minimum(lcp, self.depth - 1)
            is_ordered[ties] = (
                self.data[left + compare_offset] <= self.data[right + compare_offset]
            )
            is_equal[ties] = lcp == self.depth
        return is_ordered, is_equal


class HashComparator(ByteComparator):
    """Computes LCP lengths by binary search on prefix hashes. A hash collision overestimates the length."""

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASE):
        super().__init__(data, depth)
        self._powers = powers(base, len(data))
        self._prefixes = prefix_hashes(data, self._powers)

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Multiply each side by the other's power to align both hashes to the same buffer position.
        prefixes = self._prefixes
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = prefixes[left] * left_scale - prefixes[right] * right_scale
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            probe_len = np.minimum(lcp + (1 << bit), self.depth)
            is_match = (
                prefixes[left + probe_len] * left_scale
                - prefixes[right + probe_len] * right_scale
                == start_diff
            )
            lcp = np.maximum(lcp, probe_len * is_match)
        return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_offsets: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first ``depth`` bytes. ``bucket_offsets`` indexes into ``starts``.

    Returns the suffix array and a mask over adjacent pairs, true where both are in the same bucket and equal.
    """
    exact_comparator = ByteComparator(data, depth)
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[bucket_offsets] = True
    is_boundary = is_boundary[1:-1]
    for comparator in (HashComparator(data, depth, base), exact_comparator):
        suffix_array = _merge_sort(starts, bucket_offsets, comparator)
        is_ordered, is_equal = exact_comparator.compare(
            suffix_array[:-1], suffix_array[1:]
        )
        # Inconsistent comparisons could also drop one suffix and duplicate another.
        is_present = np.zeros(len(data), bool)
        is_present[suffix_array] = True
        if (is_ordered | is_boundary).all() and is_present[starts].all():
            break
    return suffix_array, is_equal & ~is_boundary


def _merge_sort(
    starts: np.ndarray, bucket_offsets: np.ndarray, comparator: ByteComparator
) -> np.ndarray:
    """Sort all buckets at once with a bottom-up merge sort. Merges are split into tiles that advance in lockstep."""
    order = starts.copy()
    bucket_sizes = np.diff(bucket_offsets)
    run_length = 1
    while run_length < bucket_sizes.max(initial=0):
        tile_size = min(2 * run_length, _MERGE_TILE_SIZE)
        tile_counts = np.where(
            bucket_sizes > run_length, -(-bucket_sizes // tile_size), 0
        )
        tile_offsets = concat_ranges(0, tile_counts) * tile_size
        bucket_end = np.repeat(bucket_offsets[1:], tile_counts)
        target = np.repeat(bucket_offsets[:-1], tile_counts) + tile_offsets
        begin = target - (tile_offsets & 2 * run_length - 1)
        has_right_run = begin + run_length < bucket_end
        target = target[has_right_run]
        begin = begin[has_right_run]
        middle = begin + run_length
        end = np.minimum(begin + 2 * run_length, bucket_end[has_right_run])

        source = order.copy()
        left = _find_left_cursors(source, begin, middle, end, target, comparator)
        right = middle + target - left
        for _ in range(tile_size):
            # An exhausted cursor is clamped to its run's last suffix, and the comparison result is ignored.
            left_suffix = source[np.minimum(left, middle - 1)]
            right_suffix = source[np.minimum(right, end - 1)]
            take_left = (left < middle) & (
                (right >= end) | comparator.compare(left_suffix, right_suffix)[0]
            )
            active = np.flatnonzero(target < end)
            order[target[active]] = (
                right_suffix + (left_suffix - right_suffix) * take_left
            )[active]
            left = left + take_left
            right = right + ~take_left
            target = target + 1
        run_length *= 2
    return order


def _find_left_cursors(
    source: np.ndarray,
    begin: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
    target: np.ndarray,
    comparator: ByteComparator,
) -> np.ndarray:
    """Binary search for the left run's cursor when the merge of [begin, middle) and [middle, end) reaches ``target``."""
    low = np.maximum(begin, target - (end - middle))
    high = np.minimum(target, middle)
    while len(active := np.flatnonzero(low < high)):
        left_probe = (low[active] + high[active]) >> 1
        right_probe = middle[active] + target[active] - left_probe - 1
        take_left, _ = comparator.compare(source[left_probe], source[right_probe])
        low[active[take_left]] = left_probe[take_left] + 1
        high[active[~take_left]] = left_probe[~take_left]
    return low
