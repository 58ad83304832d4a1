"""Group exact duplicate texts using Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are hash-partitioned into buckets. A bucket that fits in memory is loaded into an open-addressing hash table
that compares full texts, so hash collisions cannot cause false matches. A bucket that does not fit is spilled to
shared storage, where it survives executor loss, and is repartitioned with a different hash until every bucket fits.

Before the first shuffle, each task pre-aggregates the duplicates it reads into one record. A heavily duplicated text
therefore reaches its bucket about once per task. The duplicates' ids are not sent to that bucket; they are joined to
their group's result afterwards.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import run_offsets
from holdfast.llm.batches import (
    byte_lengths,
    slice_batches_by_key,
    list_offsets,
    to_list_array,
    slice_batches,
)
from holdfast.llm.corpus import (
    DOC_KEY,
    left_join_by_doc_key,
    disable_broadcast,
    stage,
    with_doc_key,
)

HASH_TABLE_BYTES = 32 << 20
_RECORD_OVERHEAD_BYTES = 64
_NULL_ID_SENTINEL = -(2**63)


def exact_duplicate_groups(
    docs: DataFrame, table_bytes: int = HASH_TABLE_BYTES
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` with identical text), ``group_size`` and ``kept``.

    Null text is treated as empty. Rows with the same id and text are all counted and get the same result, while
    different texts that share an id are evaluated separately. A row with a null id is kept only if none of its
    duplicates has an id. Empty input returns no rows. ``table_bytes`` limits the size of each task's hash table and
    does not affect the result; a text larger than the limit gets its own table.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    # A record represents the documents keyed in ``names``. With null ``content`` it is their group result. If ``size``
    # is also null it is a membership list: the documents that were pre-aggregated into the first one's record.
    records = with_doc_key(docs.select("doc_id", "text")).select(
        F.array(F.struct(*DOC_KEY)).alias("names"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "keep_id"
        ),
        F.lit(1).cast("long").alias("size"),
        F.xxhash64(content).alias("hash"),
        content.alias("content"),
    )
    schema = records.schema.toNullable()
    total_bytes = _estimate_total_bytes(records)
    level_outputs = []
    records = records.mapInArrow(partial(_preaggregate_duplicates, table_bytes), schema)
    for level in count():
        buckets = _repartition_by_bucket(
            records, level, math.ceil(2 * total_bytes / table_bytes)
        )
        level_outputs.append(
            stage(
                buckets.mapInArrow(partial(_deduplicate_buckets, table_bytes), schema)
            )
        )
        records = level_outputs[-1].where("content IS NOT NULL")
        if not (total_bytes := _estimate_total_bytes(records)):
            break

    resolved = reduce(DataFrame.union, level_outputs).where("content IS NULL")
    group_results = (
        resolved.where("size IS NOT NULL")
        .select(F.inline("names"), "keep_id", "size")
        .distinct()
    )
    memberships = resolved.where("size IS NULL").select(
        *(F.col("names")[0][name].alias(name) for name in DOC_KEY), "names"
    )
    member_results = memberships.join(disable_broadcast(group_results), DOC_KEY).select(
        F.inline("names"), "keep_id", "size"
    )
    duplicates = stage(
        group_results.union(member_results)
        .distinct()
        .withColumnRenamed("size", "group_size")
    )
    keep_id = F.coalesce(
        F.nullif("keep_id", F.lit(_NULL_ID_SENTINEL)), F.col("doc_id").cast("long")
    )
    group_size = F.coalesce("group_size", F.lit(1))
    is_kept = keep_id.eqNullSafe(F.col("doc_id"))
    return left_join_by_doc_key(docs, duplicates).withColumns(
        {"keep_id": keep_id, "group_size": group_size, "kept": is_kept}
    )


def find_first_occurrences(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence, using an open-addressing hash table with linear probing.

    Probing is vectorized across all values. Hashes only select slots and skip comparisons; equality is checked on
    the actual bytes.
    """
    slots = np.full(1 << (2 * len(hashes)).bit_length(), len(hashes))
    first_indices = np.arange(len(hashes))
    pending = np.arange(len(hashes))
    probe_slots = hashes % len(slots)
    while len(pending):
        is_empty = slots[probe_slots] == len(hashes)
        np.minimum.at(slots, probe_slots[is_empty], pending[is_empty])
        occupants = slots[probe_slots]
        matched = occupants == pending
        same_hash = np.flatnonzero(~matched & (hashes[occupants] == hashes[pending]))
        matched[same_hash] = pc.equal(
            contents.take(occupants[same_hash]), contents.take(pending[same_hash])
        ).to_numpy(False)
        first_indices[pending[matched]] = occupants[matched]
        pending = pending[~matched]
        probe_slots = (probe_slots[~matched] + 1) % len(slots)
    return first_indices


def _estimate_total_bytes(records: DataFrame) -> int:
    return (
        records.select(
            F.sum(F.octet_length("content").cast("long") + _RECORD_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def _repartition_by_bucket(
    records: DataFrame, level: int, min_buckets: int
) -> DataFrame:
    """Repartition and sort by ``bucket``, with equally many buckets per partition. Each level uses a different hash."""
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_hash = F.xxhash64(
        F.lit(level), "content", F.when(F.col("content").isNull(), F.col("names")[0])
    )
    records = records.withColumn(
        "bucket",
        F.pmod(
            bucket_hash,
            F.lit(num_partitions * max(math.ceil(min_buckets / num_partitions), 1)),
        ),
    )
    return records.repartitionById(
        num_partitions, (F.col("bucket") % num_partitions).cast("int")
    ).sortWithinPartitions("bucket")


def _record_sizes(records: pa.RecordBatch) -> np.ndarray:
    return byte_lengths(records["content"]) + _RECORD_OVERHEAD_BYTES


def _merge_duplicates(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge records with identical content. The merged ``names`` start with the keys of the first occurrence."""
    records = pa.concat_batches(batches)
    first_indices = find_first_occurrences(
        records["content"], records["hash"].to_numpy()
    )
    order = np.argsort(first_indices, kind="stable")
    group_offsets = run_offsets(first_indices[order])
    doc_keys = records["names"].take(order)
    representatives = order[group_offsets[:-1]]
    columns = [
        to_list_array(list_offsets(doc_keys)[group_offsets], doc_keys.flatten()),
        np.maximum.reduceat(records["keep_id"].to_numpy()[order], group_offsets[:-1]),
        np.add.reduceat(records["size"].to_numpy()[order], group_offsets[:-1]),
        records["hash"].take(representatives),
        records["content"].take(representatives),
    ]
    return pa.record_batch(columns, schema=records.schema)


def _replace_columns(
    records: pa.RecordBatch, **columns: pa.Array | None
) -> pa.RecordBatch:
    """Return the records with the given columns replaced. Passing None fills a column with nulls."""
    updated = {name: columns.get(name, records[name]) for name in records.schema.names}
    null_columns = {
        name: pa.nulls(len(records), records[name].type)
        for name, column in updated.items()
        if column is None
    }
    return pa.record_batch(updated | null_columns)


def _preaggregate_duplicates(
    table_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within a task, flushing when the table is full. The most frequent texts stay in the buffer."""
    buffered, remaining_bytes = [], table_bytes
    for batch in chain(
        slice_batches(batches, "content", _RECORD_OVERHEAD_BYTES), [None]
    ):
        if batch is not None:
            buffered.append(batch)
            remaining_bytes -= _record_sizes(batch).sum()
        if buffered and (batch is None or remaining_bytes < 0):
            table = _merge_duplicates(buffered)
            yield _replace_columns(
                table.filter(np.diff(list_offsets(table["names"])) > 1),
                size=None,
                content=None,
            )
            table = _replace_columns(
                table, names=pc.list_slice(table["names"], 0, 1)
            ).cast(table.schema)
            table = table.take(np.argsort(-table["size"].to_numpy(), kind="stable"))
            num_retained = (
                0
                if batch is None
                else max(
                    np.searchsorted(np.cumsum(_record_sizes(table)), table_bytes // 8),
                    1,
                )
            )
            yield _replace_columns(table[num_retained:])
            buffered = [table.take(np.arange(num_retained))]
            remaining_bytes = table_bytes - table_bytes // 8


def _deduplicate_buckets(
    table_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in groupby(
        slice_batches_by_key(batches, "bucket"), key=lambda keyed_batch: keyed_batch[0]
    ):
        records = (batch.drop_columns("bucket") for _, batch in bucket_batches)
        yield from _deduplicate_bucket(
            slice_batches(records, "content", _RECORD_OVERHEAD_BYTES), table_bytes
        )


def _deduplicate_bucket(
    bucket: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate groups, or its records for spilling if the distinct texts overflow the hash table."""
    buffered, remaining_bytes = [], table_bytes
    for batch in bucket:
        yield _replace_columns(batch.filter(batch["content"].is_null()))
        buffered.append(batch.filter(batch["content"].is_valid()))
        if (remaining_bytes := remaining_bytes - _record_sizes(buffered[-1]).sum()) < 0:
            buffered = [_merge_duplicates(buffered)]
            if len(buffered[0]) > 1 and _record_sizes(buffered[0]).sum() > table_bytes:
                yield from map(_replace_columns, chain(buffered, bucket))
                return
            remaining_bytes = table_bytes // 2
    table = _merge_duplicates(buffered)
    yield _replace_columns(table.filter(pc.greater(table["size"], 1)), content=None)
