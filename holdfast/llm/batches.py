"""Arrow helpers for executor-side code, which processes record batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import lengths_to_offsets, run_offsets

SLICE_BYTES = 1 << 20
MAX_MEMO_BYTES = 24 << 20


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes, or 0 for null."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", row_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES`` plus one row, adding ``row_bytes`` of overhead per row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(byte_lengths(batch[column]) + row_bytes)[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // SLICE_BYTES)):
            yield batch[start:end]


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever a numeric key changes. A group may span several slices."""
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(run_offsets(*key_arrays)):
            yield tuple(key_array[start] for key_array in key_arrays), batch[start:end]


def slice_batches_keeping_groups(
    batches: Iterable[pa.RecordBatch], key: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Like :func:`slice_batches` for rows sorted by key, but never splits a group. Callers must bound group size."""
    pending = []
    for batch_slice in slice_batches(batches, column):
        combined = pa.concat_batches([*pending, batch_slice])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return the offsets into the flattened values of a list column, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted ranges of flat indices into one list of (start, end) spans per row, relative to the row start."""
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    return to_list_array(
        span_offsets,
        pa.StructArray.from_arrays(
            [starts - row_starts, ends - row_starts], ["start", "end"]
        ),
    )


def packed(
    keys: dict[str, np.ndarray], values: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Collapse each run of equal keys into one row with list-valued columns, which shuffle faster than separate rows."""
    offsets = run_offsets(*keys.values())
    run_keys = {name: key[offsets[:-1]] for name, key in keys.items()}
    return pa.record_batch(
        run_keys
        | {name: to_list_array(offsets, column) for name, column in values.items()}
    )


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning their integer codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class MemoizedColumnFunction:
    """Caches the results of a column function by input value, so that a task does not recompute common words."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]):
        self._function = func
        self._keys = self._results = None

    def __call__(self, distinct_values: pa.Array) -> pa.Array:
        if (
            self._keys is None
            or self._keys.nbytes + self._results.nbytes > MAX_MEMO_BYTES
        ):
            self._keys, self._results = distinct_values, self._function(distinct_values)
            return self._results
        # Building the hash table on the smaller side and probing it with the cached keys is faster than the reverse.
        input_indices = (
            pc.index_in(self._keys, distinct_values).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_values), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._keys) + np.arange(len(miss_indices))
        new_keys = distinct_values.take(miss_indices)
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._results = pa.concat_arrays([self._results, self._function(new_keys)])
        return self._results.take(cache_indices)
