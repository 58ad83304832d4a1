"""Exact substring deduplication: remove long repeated byte strings using a bucketed suffix array.

A *window* is a suffix's prefix with the minimum match length. Its *anchor* (minimizer) is the smallest hash of its
fixed-length substrings. Equal windows have equal anchors, so suffixes only need sorting within their anchor's
bucket. Adjacent windows usually share an anchor, so they are shuffled together as a single text *segment*.

1. Count the anchors. A window whose anchor occurs once is unique and needs no further processing.
2. Extract the remaining segments and deduplicate them with a count, so that copies do not inflate a bucket.
3. Split oversized buckets using longer anchors, falling back to the hash of the whole window.
4. Sort the suffixes within each bucket. A window is unique unless it equals a neighbour in sort order.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    ranges_to_mask,
    reduce_windows,
    find_true_runs,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    run_offsets,
    window_starts,
)
from holdfast.llm.batches import (
    list_offsets,
    to_list_array,
    slice_batches,
    to_span_lists,
    slice_batches_keeping_groups,
)
from holdfast.llm.corpus import (
    DOC_KEY,
    with_computed_columns,
    left_join_by_doc_key,
    disable_broadcast,
    select_keyed_texts,
    stage,
)
from holdfast.llm.suffix_sort import HASH_BASE, powers, prefix_hashes, sort_suffixes
from holdfast.llm.text import to_binary_array, flatten_bytes
from holdfast.operators.frames import lookup_join

SUFFIXES_PER_BUCKET = 1 << 16
# Anchor lengths to try in order, as fractions of the window width. Shorter anchors give fewer, longer segments.
_ANCHOR_FRACTIONS = (0.32, 0.8, 1.0)
_WINDOWS_PER_TILE = 1 << 15
_WINDOWS_PER_PIECE = 1 << 9

_RUNS_TYPE = "array<struct<start: int, windows: int, anchor: long, occurrences: int>>"


def remove_repeated_bytes(
    docs: DataFrame, width: int = 200, max_bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove all occurrences, including the first, of every ``width``-byte substring that appears more than once.

    Texts are compared as UTF-8. Matches may overlap or fall within one document, but never span documents. Every row
    is returned with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, end-exclusive) and ``kept_bytes``, which
    is binary because a span may end mid-character. ``max_bucket_suffixes`` bounds memory without affecting results.

    Nothing is removed from null, empty or short texts. Each row is a separate document, even with a null or duplicate
    id, so duplicate rows match each other. A very long text is hashed and segmented by a single task, with memory
    proportional to its length, but its suffixes are sorted across many tasks. Empty input returns no rows.
    """
    anchor_lengths = [max(round(width * fraction), 1) for fraction in _ANCHOR_FRACTIONS]
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))

    runs = stage(
        _with_anchor_runs(texts, width, anchor_lengths[0], DOC_KEY).select(
            *DOC_KEY, F.inline("runs")
        )
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .where("total > 1")
    )
    candidates = stage(
        lookup_join(runs, repeated_anchors, ["anchor"], "left_semi")
        .groupBy(DOC_KEY)
        .agg(F.collect_set(F.struct("start", "windows", "anchor")).alias("runs"))
    )
    candidate_texts = texts.join(disable_broadcast(candidates), DOC_KEY).withColumns(
        {"origin": F.lit(0), "copies": F.lit(1)}
    )
    segments = _deduplicate_pieces(candidate_texts, width)

    sortable_dfs = []
    for anchor_length in anchor_lengths[1:]:
        bucket_sizes = segments.groupBy("anchor").agg(
            F.sum("windows").alias("suffixes")
        )
        oversized_buckets = stage(
            bucket_sizes.where(F.col("suffixes") > max_bucket_suffixes)
        )
        if oversized_buckets.isEmpty():
            break
        sortable_dfs.append(
            lookup_join(segments, oversized_buckets, ["anchor"], "left_anti")
        )
        segments_to_split = lookup_join(
            segments, oversized_buckets, ["anchor"], "left_semi"
        )
        segments = _deduplicate_pieces(
            _with_anchor_runs(
                segments_to_split,
                width,
                anchor_length,
                [*DOC_KEY, "origin", "copies", "text"],
            ),
            width,
        )

    unique_runs = _find_unique_windows(
        reduce(DataFrame.unionByName, sortable_dfs, segments), width
    )
    candidate_runs_col = F.transform(
        "runs", lambda run: run.dropFields("anchor")
    ).alias("suspected")
    runs_by_doc = candidates.join(unique_runs, DOC_KEY, "left").select(
        *DOC_KEY, F.struct(candidate_runs_col, "unique").alias("removed_spans")
    )
    return with_computed_columns(
        left_join_by_doc_key(docs, stage(runs_by_doc)),
        lambda texts, runs: _strip_repeats(texts, *runs.flatten(), width),
        "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary",
        "removed_spans",
    )


def _with_anchor_runs(
    df: DataFrame, width: int, anchor_length: int, passthrough_cols: list[str]
) -> DataFrame:
    """Return ``passthrough_cols`` plus ``runs``, each text's runs of consecutive windows sharing an anchor."""

    def append_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(passthrough_cols).append_column(
                "runs",
                _find_anchor_runs(*flatten_bytes(batch["text"]), width, anchor_length),
            )

    return df.mapInArrow(
        append_runs, f"{df.select(passthrough_cols).schema.toDDL()}, runs {_RUNS_TYPE}"
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_length: int
) -> pa.Array:
    base_powers = powers(HASH_BASE, _WINDOWS_PER_TILE + width)
    inverse_powers = powers(pow(HASH_BASE, -1, 2**64), _WINDOWS_PER_TILE + width)
    positions = np.arange(_WINDOWS_PER_TILE + width, dtype=np.uint64)
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for tile_start in range(0, len(data) - width + 1, _WINDOWS_PER_TILE):
        prefixes = prefix_hashes(
            data[tile_start : tile_start + _WINDOWS_PER_TILE + width - 1], base_powers
        )
        hashes = prefixes[anchor_length:] - prefixes[:-anchor_length]
        hashes = splitmix64(hashes * inverse_powers[: len(hashes)])
        # Pack the position into the low 32 bits so that the minimum also locates the leftmost smallest hash.
        minimizers = reduce_windows(
            hashes >> 32 << 32 | positions[: len(hashes)],
            width - anchor_length + 1,
            np.minimum,
        )
        tile_changes = np.flatnonzero(run_start_mask(minimizers))
        change_points.append(tile_start + tile_changes)
        anchors.append(hashes[minimizers[tile_changes].astype(np.uint32)])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    # The texts were hashed as one buffer. Start a new run at each text and drop windows that cross a text boundary.
    starts = np.union1d(change_points, offsets[:-1][np.diff(offsets) >= width])
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_idx + 1] - width + 1
    )
    starts, ends, row_idx = (
        values[starts < ends] for values in (starts, ends, row_idx)
    )
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1].view(
        np.int64
    )

    # Periodic text repeats the same anchor every few bytes. Merge those runs and count the occurrences.
    merged_offsets = run_offsets(
        row_idx, anchors, (starts - offsets[row_idx]) // _WINDOWS_PER_PIECE
    )
    first = merged_offsets[:-1]
    last = merged_offsets[1:] - 1
    fields = {
        "start": (starts[first] - offsets[row_idx[first]]).astype(np.int32),
        "windows": (ends[last] - starts[first]).astype(np.int32),
        "anchor": anchors[first],
        "occurrences": np.diff(merged_offsets).astype(np.int32),
    }
    return to_list_array(
        np.searchsorted(row_idx[first], np.arange(len(offsets))),
        pa.record_batch(fields).to_struct_array(),
    )


def _deduplicate_pieces(df: DataFrame, width: int) -> DataFrame:
    """Extract each run's segment and deduplicate, counting copies. The location is only used when ``copies`` is 1."""
    segments = df.select(
        *DOC_KEY, "origin", "copies", "text", F.inline("runs")
    ).withColumns(
        {
            "text": F.substring(
                "text", F.col("start") + 1, F.col("windows") + width - 1
            ),
            "origin": F.col("origin") + F.col("start"),
        }
    )
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "origin")]
    return stage(
        segments.groupBy("anchor", "windows", "text").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )


def _find_unique_windows(segments: DataFrame, width: int) -> DataFrame:
    """Return each document's runs of windows that occur only once according to the suffix array."""

    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_keeping_groups(batches, "anchor", "text"):
            data, offsets = flatten_bytes(batch["text"])
            starts, window_offsets = window_starts(offsets, width)
            order, equals_next = sort_suffixes(
                data,
                starts,
                window_offsets[run_offsets(batch["anchor"].to_numpy())],
                width,
            )
            is_unique = np.zeros(len(data), bool)
            is_unique[starts] = np.repeat(
                batch["copies"].to_numpy() == 1, np.diff(window_offsets)
            )
            is_unique[order[:-1][equals_next]] = is_unique[order[1:][equals_next]] = (
                False
            )
            run_starts, run_ends = find_true_runs(is_unique, offsets)
            segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
            run_columns = {
                "start": batch["origin"].to_numpy()[segment_idx]
                + run_starts
                - offsets[segment_idx],
                "windows": run_ends - run_starts,
            }
            yield pa.record_batch(
                {name: batch[name].take(segment_idx) for name in DOC_KEY} | run_columns
            )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            find_unique_runs, "id long, text_hash long, start long, windows long"
        )
        .groupBy(DOC_KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("unique"))
    )


def _strip_repeats(
    texts: pa.Array, candidate_runs: pa.Array, unique_runs: pa.Array, width: int
) -> list:
    data, offsets = flatten_bytes(texts)

    def runs_to_mask(runs: pa.Array) -> np.ndarray:
        starts, n_windows = (field.to_numpy() for field in runs.flatten().flatten())
        starts = starts + offsets[offsets_to_row_indices(list_offsets(runs))]
        return ranges_to_mask(len(data), starts, starts + n_windows)

    run_starts, run_ends = find_true_runs(
        runs_to_mask(candidate_runs) & ~runs_to_mask(unique_runs), offsets
    )
    is_removed = ranges_to_mask(len(data), run_starts, run_ends + width - 1)
    starts, ends = find_true_runs(is_removed, offsets)
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    kept_bytes = to_binary_array(data[~is_removed], offsets - cumulative_removed)
    return [
        np.diff(offsets),
        np.diff(cumulative_removed),
        to_span_lists(starts, ends, offsets),
        kept_bytes,
    ]
