"""A blocked count-min sketch, sharded so that it scales with the corpus.

A hash selects a shard, a block within that shard, and one counter in each of the block's three rows. Counters
saturate at two, which is enough to detect duplicates. An item's estimate is the minimum of its counters, so it never
undercounts below that cap.

A single partition updates few of a shard's counters, so its sketch is shuffled in sparse form: one 32-bit entry for
each triple of counters it increments, with the lowest bit set if the increment is two.
"""

from collections.abc import Iterator

import numpy as np

from holdfast.llm.arrays import run_start_mask, run_offsets

_LINE_BITS, _ROWS, _COLUMN_BITS = 19, 3, 4

# With this many distinct items per shard, under 2% of the items that occur once are falsely reported as duplicates.
SHARD_CAPACITY = 1 << 21


def hash_to_addresses(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map hashes to counter addresses, with the shard id in the upper 32 bits and the entry in the lower 32."""
    shard_ids = (hashes >> 32) * np.uint64(shards) >> 32
    return (shard_ids << 32 | hashes & np.uint64(0xFFFFFFFE)).astype(np.int64)


def entries_to_addresses(shards: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Convert shard ids and sparse sketch entries back to counter addresses."""
    return shards.astype(np.int64) << 32 | entries.astype(np.int64) & 0xFFFFFFFE


def build_sparse_sketch(
    hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sparse sketch of the hashes and return each entry's shard id and value, sorted by shard."""
    addresses = np.sort(hash_to_addresses(hashes, shards))
    offsets = run_offsets(addresses)
    entries = addresses[offsets[:-1]] | (np.diff(offsets) > 1)
    return entries >> 32, entries.astype(np.int32)


class SketchShard:
    """The counters of one shard. They take a fixed 24 MB, regardless of how many entries are merged."""

    def __init__(self):
        self._counters = np.zeros((_ROWS, 1 << _LINE_BITS + _COLUMN_BITS), np.uint8)

    def merge(self, entries: np.ndarray) -> None:
        """Add the entries of any number of sparse sketches."""
        for row, indices in self._cells(
            np.concatenate([entries, entries[entries & 1 == 1]])
        ):
            indices.sort()
            row[indices] = np.minimum(row[indices] + 1, 2)
            row[indices[~run_start_mask(indices)]] = 2

    def estimate(self, entries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the count of each entry's item: 0, 1, or 2 for two or more."""
        return np.minimum.reduce(
            [row[indices] for row, indices in self._cells(entries)]
        )

    def _cells(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bits = entries.view(np.uint32) >> 1
        block_offset = bits >> _ROWS * _COLUMN_BITS << _COLUMN_BITS
        for row_index, row in enumerate(self._counters):
            yield row, block_offset | (bits >> row_index * _COLUMN_BITS) & (
                (1 << _COLUMN_BITS) - 1
            )
