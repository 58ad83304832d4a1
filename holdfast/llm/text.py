"""Convert text columns to flat UTF-8 byte buffers and split them into words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.arrays import find_true_runs
from holdfast.llm.batches import factorize

# Inclusive code point ranges of scripts written without spaces: Thai, Lao, Tibetan and Burmese;
# Khmer; and four blocks of Chinese and Japanese.
UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0x109F),
    (0x1780, 0x17FF),
    (0x2E80, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)
# The same ranges, formatted for use in a regex character class.
UNSPACED_CHAR_CLASS = "".join(
    rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in UNSPACED_SCRIPT_RANGES
)


class Words(NamedTuple):
    """The words in a batch of texts, delimited by ASCII whitespace."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    numbers: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return the 128-bit hash of each vocabulary entry as a uint64 array of shape (2, n)."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer and its offsets in an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges into an Arrow binary array. The ranges must be sorted and disjoint."""
    with_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]).ravel(), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split flattened texts on ASCII whitespace and dictionary-encode the words."""
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return Words(
        starts,
        ends,
        np.searchsorted(starts, offsets),
        *factorize(extract_byte_ranges(data, starts, ends)),
    )
