"""Deduplicate passages by word n-gram (window), using a count-min sketch as a prefilter.

1. Hash-partition the documents into blocks of a few megabytes and build a sketch of each block's windows.
2. Merge the sketches per shard, then look up which of each block's entries have an estimated count above one.
   The merged sketch grows with the corpus, so it stays on the executors and is neither collected nor broadcast.
3. Group only those candidate windows by a 128-bit fingerprint of their words, and keep the first occurrence in each
   group. The sketch never undercounts, so there are no false negatives, and false positives form singleton groups.

Each block emits a distinct window only once, so even a very common passage adds just one entry per block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import count_min
from holdfast.llm.arrays import (
    ranges_to_mask,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    window_hashes,
    window_starts,
)
from holdfast.llm.batches import (
    slice_batches_by_key,
    list_offsets,
    to_list_array,
    packed,
    to_span_lists,
)
from holdfast.llm.corpus import (
    DOC_KEY,
    with_computed_columns,
    left_join_by_doc_key,
    repartition_by_index,
    select_keyed_texts,
    stage,
)
from holdfast.llm.text import flatten_bytes, split_words

BLOCK_BYTES = 2 << 20
# Only used to size the sketch. Shorter words cause more false positives but never change the result.
_BYTES_PER_WORD = 6

_WINDOW_COLUMNS = ["high", "low", *DOC_KEY, "start"]
_WINDOW_LISTS_SCHEMA = "high array<long>, low array<long>, id array<long>, text_hash array<long>, start array<int>"


def remove_repeated_windows(
    docs: DataFrame, width: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Words are split on ASCII whitespace and
    compared without normalization. Every row is returned with ``n_words``, ``n_removed``, ``removed_spans``
    (word positions, end-exclusive) and ``kept_text`` (the remaining words, joined by single spaces).

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one document and get
    the same result. Different texts sharing an id are ordered by hash, and null ids sort last. A very long text
    increases its block's size, and task memory with it. Empty input returns no rows.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = total_bytes // (_BYTES_PER_WORD * count_min.SHARD_CAPACITY) + 1
    blocks = select_keyed_texts(docs).withColumn(
        "block", F.pmod(F.xxhash64(*DOC_KEY), F.lit(total_bytes // block_bytes + 1))
    )
    blocks = repartition_by_index(blocks, "block").dropDuplicates(["block", *DOC_KEY])
    candidates = stage(_estimate_repeats(blocks, width, n_shards))
    duplicates = stage(_find_repeated_windows(blocks, candidates, width, n_shards))
    return with_computed_columns(
        left_join_by_doc_key(
            docs, duplicates.withColumnRenamed("starts", "removed_spans")
        ),
        partial(_strip_windows, width=width),
        "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string",
        "removed_spans",
    )


def _estimate_repeats(blocks: DataFrame, width: int, n_shards: int) -> DataFrame:
    """Return, per block and shard, the entries whose estimated count in the merged sketch exceeds one."""

    def build_sketch(block: pa.Table) -> pa.Table:
        words = split_words(*flatten_bytes(block["text"].combine_chunks()))
        starts, _ = window_starts(words.offsets, width)
        shard_ids, entries = count_min.build_sparse_sketch(
            window_hashes(words.hashes()[0][words.numbers], width)[starts], n_shards
        )
        keys = {
            "shard": shard_ids.astype(np.int32),
            "block": np.full(len(shard_ids), block["block"][0].as_py(), np.int32),
        }
        return pa.table(packed(keys, {"entries": entries}))

    def merge_and_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            slice_batches_by_key(batches, "shard", "asking"), lambda item: item[0][0]
        ):
            merged_sketch = count_min.SketchShard()
            for (_, is_query), batch in shard_batches:
                entries = batch["entries"].flatten().to_numpy()
                if is_query:
                    is_repeated = merged_sketch.estimate(entries) > 1
                    repeated_entries = to_list_array(
                        lengths_to_offsets(is_repeated)[list_offsets(batch["entries"])],
                        entries[is_repeated],
                    )
                    yield batch.select(["shard", "block"]).append_column(
                        "entries", repeated_entries
                    )
                else:
                    merged_sketch.merge(entries)

    schema = "shard int, block int, entries array<int>"
    # Stream each shard's sketches twice, first to merge and then to query, to avoid buffering them in memory.
    return (
        repartition_by_index(
            blocks.groupBy("block").applyInArrow(build_sketch, schema), "shard"
        )
        .withColumn("asking", F.explode(F.lit([0, 1])))
        .sortWithinPartitions("shard", "asking")
        .mapInArrow(merge_and_query, schema)
        .where(F.size("entries") > 0)
    )


def _find_repeated_windows(
    blocks: DataFrame, candidates: DataFrame, width: int, n_shards: int
) -> DataFrame:
    """Return each document's ``starts`` of windows that also occur earlier, omitting documents with none."""

    def fingerprint_candidates(block: pa.Table, block_candidates: pa.Table) -> pa.Table:
        words = split_words(*flatten_bytes(block["text"].combine_chunks()))
        starts, window_offsets = window_starts(words.offsets, width)
        high, low = (
            window_hashes(word_hashes[words.numbers], width)[starts]
            for word_hashes in words.hashes()
        )
        entries = block_candidates["entries"].combine_chunks()
        entry_shards = block_candidates["shard"].to_numpy()[
            offsets_to_row_indices(list_offsets(entries))
        ]
        repeated_addresses = count_min.entries_to_addresses(
            entry_shards, entries.flatten().to_numpy()
        )
        candidate_idx = pc.indices_nonzero(
            pc.is_in(
                count_min.hash_to_addresses(high, n_shards),
                pa.array(repeated_addresses),
            )
        ).to_numpy()
        doc_idx = offsets_to_row_indices(window_offsets)[candidate_idx]
        windows, is_first = _group_by_fingerprint(
            {
                "high": high[candidate_idx].view(np.int64),
                "low": low[candidate_idx].view(np.int64),
            }
            | {name: block[name].to_numpy()[doc_idx] for name in DOC_KEY}
            | {
                "start": (starts[candidate_idx] - words.offsets[doc_idx]).astype(
                    np.int32
                )
            }
        )
        # Duplicates within the block are already confirmed, so pass them through under a negative per-block shard key.
        shard_ids = (
            count_min.hash_to_addresses(windows["high"].view(np.uint64), n_shards) >> 32
        )
        shard_ids = np.where(is_first, shard_ids, -1 - block["block"][0].as_py())
        order = np.lexsort((windows["start"], windows["id"], shard_ids))
        return pa.table(
            packed(
                {"shard": shard_ids[order]},
                {name: values[order] for name, values in windows.items()},
            )
        )

    def drop_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard_id,), shard_batches in groupby(
            slice_batches_by_key(batches, "shard"), itemgetter(0)
        ):
            chunks = (
                {name: batch[name].flatten().to_numpy() for name in _WINDOW_COLUMNS}
                for _, batch in shard_batches
            )
            for duplicates in (
                chunks if shard_id < 0 else _iter_later_occurrences(chunks)
            ):
                yield pa.record_batch(
                    {name: duplicates[name] for name in (*DOC_KEY, "start")}
                )

    cogrouped = blocks.groupBy("block").cogroup(
        repartition_by_index(candidates, "block").groupBy("block")
    )
    return (
        repartition_by_index(
            cogrouped.applyInArrow(
                fingerprint_candidates, f"shard long, {_WINDOW_LISTS_SCHEMA}"
            ),
            "shard",
        )
        .sortWithinPartitions("shard")
        .mapInArrow(drop_first_occurrences, "id long, text_hash long, start int")
        .groupBy(DOC_KEY)
        .agg(F.collect_list("start").alias("starts"))
    )


def _group_by_fingerprint(
    *chunks: dict[str, np.ndarray]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the windows sorted by fingerprint and position, and a mask of each fingerprint's first occurrence."""
    windows = pa.table(
        {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in _WINDOW_COLUMNS
        }
    )
    windows = windows.sort_by([(name, "ascending") for name in _WINDOW_COLUMNS])
    columns = {name: windows[name].to_numpy() for name in _WINDOW_COLUMNS}
    return columns, run_start_mask(columns["high"], columns["low"])


def _iter_later_occurrences(
    chunks: Iterator[dict[str, np.ndarray]],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield a shard's duplicates. The buffer is compacted when it doubles, so memory scales with distinct windows."""
    buffer, n_buffered, limit = [], 0, 0
    chunk = next(chunks, None)
    while chunk is not None:
        buffer.append(chunk)
        n_buffered += len(chunk["id"])
        chunk = next(chunks, None)
        if chunk is None or n_buffered > limit:
            windows, is_first = _group_by_fingerprint(*buffer)
            yield {name: values[~is_first] for name, values in windows.items()}
            buffer = [{name: values[is_first] for name, values in windows.items()}]
            n_buffered = is_first.sum()
            limit = 2 * n_buffered


def _strip_windows(texts: pa.Array, starts: pa.Array, width: int) -> list:
    words = split_words(*flatten_bytes(texts))
    flat_starts = (
        starts.flatten().to_numpy()
        + words.offsets[offsets_to_row_indices(list_offsets(starts))]
    )
    is_removed = ranges_to_mask(len(words.numbers), flat_starts, flat_starts + width)
    kept_offsets = lengths_to_offsets(~is_removed)[words.offsets]
    kept_words = to_list_array(
        kept_offsets,
        words.vocabulary.cast(pa.binary()).take(words.numbers[~is_removed]),
    )
    n_words = np.diff(words.offsets)
    spans = to_span_lists(*find_true_runs(is_removed, words.offsets), words.offsets)
    return [
        n_words,
        n_words - np.diff(kept_offsets),
        spans,
        pc.binary_join(kept_words, b" ").view(pa.string()),
    ]
