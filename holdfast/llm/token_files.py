"""Write a corpus as flat files of token ids that a trainer can memory-map, and read them back.

Documents are range-partitioned and sorted by ``doc_id``. Each partition becomes a shard of three little-endian files:

- ``NAME.tokens``: the token ids as uint16, or uint32 for a large vocabulary;
- ``NAME.offsets``: the uint64 start offset of each document in that file, followed by the total token count;
- ``NAME.doc_ids``: the non-null document ids as int64.

The ``manifest`` table lists the shards. A shard's ``base`` is the total token count of all preceding shards, so write
tasks do not depend on each other. Each task attempt writes under a unique name, and the manifest, written last,
lists only the attempts that Spark accepted. A lost executor leaves orphan files that are not in the manifest.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.arrays import lengths_to_offsets, run_offsets
from holdfast.llm.batches import list_offsets, to_list_array, slice_batches
from holdfast.llm.chunks import ChunkedEncoder, supports_chunking, read_tokenizer
from holdfast.sources.storage import join_path, exists, qualify_path

MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = "shard int, name string, token_bytes int, n_docs long, n_tokens long"
_CHUNKS_PER_CALL = 1 << 10
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, write the shards and return the manifest.

    ``folder`` must be accessible from all executors and must not already contain a manifest. A null or empty text
    produces only ``eos_id``. Every row is written: null ids sort last, and duplicate ids are ordered by text hash.
    Other columns are ignored. An empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, join_path(folder, MANIFEST_NAME)):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_config = read_tokenizer(tokenizer_path)
    tokenizer_json = json.dumps(tokenizer_config)
    use_chunking = supports_chunking(tokenizer_config)
    token_bytes = (
        2
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )
    # A Python worker reuses its copy of a broadcast across tasks, which preserves the encoder's chunk cache.
    encoder_cache = spark.sparkContext.broadcast([])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first := next(slices, None)) is not None:
            if not encoder_cache.value:
                encoder_cache.value.append(
                    _build_library_encoder(tokenizer_json, use_chunking)
                )
            (encode,) = encoder_cache.value
            encoded_batches = (
                (batch["doc_id"], encode(batch["text"]))
                for batch in chain([first], slices)
            )
            yield _write_shard(encoded_batches, folder, token_bytes, eos_id)

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Collects only one row per non-empty partition.
    shards = sorted(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).collect())
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_df = spark.createDataFrame(
        [(*shard, base) for shard, base in zip(shards, base_offsets)],
        f"{_MANIFEST_SCHEMA}, base long",
    )
    manifest_df.coalesce(1).write.parquet(join_path(folder, MANIFEST_NAME))
    return spark.read.parquet(join_path(folder, MANIFEST_NAME))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``packed_ids``.

    Token ids are packed as little-endian uint32, regardless of their width on disk.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            reader = ShardReader(folder, entry["name"], entry["token_bytes"])
            offsets = reader.offsets.astype(np.int64)
            for first, end in pairwise(run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)):
                bounds = offsets[first : end + 1]
                buffers = [
                    (4 * (bounds - bounds[0])).astype(np.int32),
                    reader.tokens(first, end).astype("<u4"),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.binary(), end - first, [None, *map(pa.py_buffer, buffers)]
                )
                columns = [
                    reader.doc_ids[first:end],
                    entry["base"] + bounds[:-1],
                    np.diff(bounds),
                    packed_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "packed_ids"]
                )

    manifest_df = spark.read.parquet(join_path(folder, MANIFEST_NAME))
    shards_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return shards_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, packed_ids binary"
    )


class ShardReader:
    """Random-access reader for one shard. Local files are memory-mapped; remote files use range reads."""

    def __init__(self, folder: str, name: str, token_bytes: int):
        self._system, self._stem = _resolve_filesystem(join_path(folder, name))
        self._kind = np.dtype(f"<u{token_bytes}")
        self.offsets = np.frombuffer(self._bytes("offsets"), "<u8")
        non_null_ids = pa.array(np.frombuffer(self._bytes("doc_ids"), "<i8"))
        self.doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(len(self.offsets) - 1 - len(non_null_ids), non_null_ids.type),
            ]
        )

    def tokens(self, first: int, end: int) -> np.ndarray:
        """Return the token ids of the documents at positions ``[first, end)`` in the shard."""
        start_byte, end_byte = (
            int(self.offsets[i]) * self._kind.itemsize for i in (first, end)
        )
        return np.frombuffer(
            self._bytes("tokens", start_byte, end_byte - start_byte), self._kind
        )

    def _bytes(
        self, suffix: str, offset: int = 0, length: int | None = None
    ) -> pa.Buffer:
        with self._system.open_input_file(f"{self._stem}.{suffix}") as file:
            file.seek(offset)
            return file.read_buffer(length)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _build_library_encoder(tokenizer_json: str, use_chunking: bool) -> ChunkedEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(chunks: list[str]) -> pa.Array:
        token_ids = []
        counts = np.zeros(len(chunks), np.int64)
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
        return to_list_array(lengths_to_offsets(counts), np.array(token_ids, np.uint32))

    return ChunkedEncoder(encode, use_chunking)


def _write_shard(
    encoded_batches: Iterator[tuple[pa.Array, pa.Array]],
    folder: str,
    token_bytes: int,
    eos_id: int,
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{root}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{root}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{root}/{name}.doc_ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, token_ids in encoded_batches:
            doc_ends = list_offsets(token_ids)[1:]
            tokens = np.insert(
                token_ids.flatten().to_numpy().astype(f"<u{token_bytes}"),
                doc_ends,
                eos_id,
            )
            token_file.write(tokens)
            offset_file.write(
                (n_tokens + doc_ends + np.arange(1, len(doc_ends) + 1)).astype("<u8")
            )
            doc_id_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(doc_ends), n_tokens + len(tokens)
    columns = [
        np.int32([shard_id]),
        [name],
        np.int32([token_bytes]),
        [n_docs],
        [n_tokens],
    ]
    return pa.record_batch(
        columns, ["shard", "name", "token_bytes", "n_docs", "n_tokens"]
    )
