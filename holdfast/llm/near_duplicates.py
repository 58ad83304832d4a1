"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Each text is represented as a bag (multiset) of shingles, weighted by frequency. Case and the punctuation around
words are ignored, since an edit often moves a period or a comma too.

1. Identical bags are deduplicated to one representative.
2. Representatives whose DartMinHash signatures match on an entire band share an LSH bucket.
3. Each bucket is hash-partitioned into tiles of bounded size. A task computes exact similarities within a tile and
   emits only a spanning forest. The bucket's first member is replicated to all its tiles to connect large clusters.
4. If a large bucket still has several clusters, its stragglers (members outside the largest cluster) are replicated
   to the tiles that may contain a match, so no edge is lost. An exact prefix filter finds those tiles: two similar
   texts must share a shingle that is among the rarest of both (Xiao et al., 2008).
5. The clusters (classes) are the connected components of the similarity graph.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    GOLDEN_RATIO,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
    window_starts,
)
from holdfast.llm.batches import (
    to_list_array,
    slice_batches,
    slice_batches_keeping_groups,
)
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import (
    DOC_KEY,
    left_join_by_doc_key,
    disable_broadcast,
    select_keyed_texts,
    stage,
    with_doc_key,
)
from holdfast.llm.dart_minhash import compute_dart_signatures
from holdfast.llm.text import flatten_bytes, split_words
from holdfast.operators.frames import lookup_join

DOCUMENTS_PER_TILE = 256
# A text occupies one extra slot in its tile per this many shingles.
_SHINGLES_PER_SLOT = 1024
_MAX_MATRIX_CELLS = 1 << 22
_TOLERANCE = 1e-6
_PUNCTUATION = string.punctuation.encode()


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 25,
    band_size: int = 5,
    tile_documents: int = DOCUMENTS_PER_TILE,
) -> DataFrame:
    """Return the key, ``class_id``, ``kept`` flag and row count (``rows``) of each document in a multi-row cluster.

    A cluster is a connected component of the pairs with similarity of at least ``threshold``. The document with the
    smallest key is kept and provides the cluster id. There are no false-positive pairs. With the default bands, the
    false-negative rate is 1 in 20,000 at a similarity of exactly 0.8 and 1 in five billion at 0.9. A text shorter
    than ``width`` words is a single shingle. ``tile_documents`` bounds memory usage.
    """
    texts = select_keyed_texts(docs.where("doc_id IS NOT NULL")).withColumn(
        "text", F.lower("text")
    )
    # Ids may not be unique, so assign each row a surrogate key and materialize it before anything depends on it.
    signatures = stage(
        _compute_signatures(texts, width, bands, band_size).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    node_keys = signatures.select("node", *DOC_KEY)
    bag_groups = signatures.groupBy("bag").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    duplicates = lookup_join(
        signatures.select("node", "bag"),
        bag_groups.where("root < last"),
        ["bag"],
        "inner",
    )
    duplicates = stage(duplicates.where("root < node").select("node", "root"))

    members = stage(
        _find_bucket_members(
            signatures.join(disable_broadcast(duplicates), "node", "left_anti"),
            tile_documents,
        )
    )
    candidates = texts.join(
        disable_broadcast(
            node_keys.join(disable_broadcast(members), "node", "left_semi")
        ),
        DOC_KEY,
    )
    texts = stage(candidates.groupBy("node").agg(F.min("text").alias("text")))
    tile_ids = F.when(F.col("node") == F.col("first"), _all_tile_ids()).otherwise(
        F.array(_assign_tile())
    )
    tiles = members.select("bucket", "node", F.explode(tile_ids).alias("tile"))
    clusters = connected_components(_links_in_tiles(tiles, texts, width, threshold))

    if not (large_buckets := members.where("tiles > 1")).isEmpty():
        prefixes = stage(
            _prefixes(
                texts.join(
                    disable_broadcast(
                        _find_unresolved_members(large_buckets, clusters)
                    ),
                    "node",
                ),
                width,
                threshold,
            )
        )
        edges = _links_in_tiles(
            _build_straggler_tiles(prefixes, tile_documents), texts, width, threshold
        )
        clusters = connected_components(clusters.unionByName(edges))

    duplicates = lookup_join(
        duplicates, clusters.toDF("root", "next"), ["root"]
    ).selectExpr("node", "coalesce(next, root) AS root")
    nodes = (
        clusters.unionByName(duplicates)
        .select(F.explode(F.array("node", "root")).alias("node"), "root")
        .distinct()
    )
    clustered = stage(
        node_keys.join(disable_broadcast(nodes), "node")
        .groupBy("root", *DOC_KEY)
        .agg(F.count("*").alias("rows"))
    )
    clustered = lookup_join(
        clustered,
        clustered.groupBy("root").agg(F.min(F.struct(*DOC_KEY)).alias("first")),
        ["root"],
        "inner",
    )
    is_kept = F.struct(*DOC_KEY) == F.col("first")
    return stage(
        clustered.select(
            *DOC_KEY, F.col("first.id").alias("class_id"), is_kept.alias("kept"), "rows"
        )
    )


def near_duplicate_classes(docs: DataFrame, **options) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the cluster from :func:`find_near_duplicates`, and ``kept``.

    All null and empty texts form one cluster. Rows with the same id and text get the same result. Different texts
    with the same id are evaluated separately, so two clusters may share that id. Rows with a null id are not compared:
    they are kept, with a null ``class_id``. A very long text is compared in full and takes up most of a tile. Empty
    input returns no rows.
    """
    clustered = left_join_by_doc_key(
        docs, find_near_duplicates(docs, **options).drop("rows")
    )
    return clustered.withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "kept": F.coalesce("kept", F.lit(True)),
        }
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row per cluster from :func:`near_duplicate_classes`, preserving the input columns."""
    duplicates = find_near_duplicates(docs, **options)
    keyed_rows = with_doc_key(
        docs.select("doc_id", "text", F.struct(docs["*"]).alias("row"))
    ).select(*DOC_KEY, "row")
    unique_rows = keyed_rows.join(
        disable_broadcast(duplicates.where("NOT kept OR rows > 1")),
        DOC_KEY,
        "left_anti",
    )
    repeated_rows = keyed_rows.join(
        disable_broadcast(duplicates.where("kept AND rows > 1")), DOC_KEY, "left_semi"
    )
    # Grouping by only part of the join key forces another shuffle, which lets Spark split a skewed key in the join.
    deduped_rows = repeated_rows.groupBy("text_hash", "row.doc_id").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_rows.select("row").union(deduped_rows.select("row")).select("row.*")


def compute_shingle_bags(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates, and the per-text offsets."""
    words = split_words(*flatten_bytes(texts))
    stripped_words = [
        word.strip(_PUNCTUATION) or word
        for word in words.vocabulary.to_numpy(zero_copy_only=False)
    ]
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], word_counts)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, stripped_words), np.uint64
    )[words.numbers]
    starts, offsets = window_starts(padded_offsets, width)
    shingles = window_hashes(hashes, width)[starts]
    for begin, end in pairwise(offsets.tolist()):
        shingles[begin:end].sort()
    return shingles, offsets


def _build_occurrence_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert shingle bags to sets with one element per occurrence, so plain Jaccard equals weighted Jaccard."""
    shingles, offsets = compute_shingle_bags(texts, width)
    occurrence_indices = concat_ranges(
        0, np.diff(run_offsets(shingles, offsets_to_row_indices(offsets)))
    )
    return shingles + occurrence_indices.astype(np.uint64) * GOLDEN_RATIO, offsets


def _compute_signatures(
    texts: DataFrame, width: int, bands: int, band_size: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, row_bytes=32 * bands * band_size):
            shingles, offsets = compute_shingle_bags(batch["text"], width)
            runs = run_offsets(shingles, offsets_to_row_indices(offsets))
            signatures = compute_dart_signatures(
                shingles[runs[:-1]],
                np.diff(runs),
                runs.searchsorted(offsets),
                bands * band_size,
            )
            # A dart's id determines its position in the signature, so different bands get different keys.
            band_keys = splitmix64(signatures.reshape(-1, band_size).sum(axis=1)).view(
                np.int64
            )
            bag_hashes = [
                xxhash.xxh3_128_digest(shingles[begin:end])
                for begin, end in pairwise(offsets.tolist())
            ]
            columns = [
                bag_hashes,
                np.diff(offsets),
                to_list_array(bands * np.arange(len(offsets)), band_keys),
            ]
            yield pa.record_batch(
                [*batch.select(DOC_KEY).columns, *columns],
                [*DOC_KEY, "bag", "weight", "bands"],
            )

    return texts.mapInArrow(
        hash_batches,
        "id long, text_hash long, bag binary, weight long, bands array<long>",
    )


def _tile_count(tile_documents: int) -> Column:
    slots = F.least(
        1 + F.floor(F.col("weight") / _SHINGLES_PER_SLOT),
        F.lit(max(tile_documents // 2, 1)),
    )
    return F.ceil(F.sum(slots) / tile_documents).alias("tiles")


def _all_tile_ids() -> Column:
    return F.sequence(F.lit(0), F.col("tiles") - 1)


def _assign_tile() -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col("tiles"))


def _find_bucket_members(signed: DataFrame, tile_documents: int) -> DataFrame:
    """Return the members of non-singleton buckets. Bucket ids hash the members, which deduplicates identical buckets."""
    banded = signed.select("node", "weight", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.xxhash64(F.bit_xor(F.xxhash64("node")), F.min("node"), F.max("node")).alias(
            "bucket"
        ),
        _tile_count(tile_documents),
    )
    members = lookup_join(banded, buckets.where("first < last"), ["band"], "inner")
    return members.select("bucket", "first", "tiles", "node", "weight").distinct()


def _find_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets. A ``straggler`` is outside the largest cluster of any such bucket.

    Each member gets a single new ``bucket``, keyed by one of those largest clusters, to co-locate related texts.
    """
    members = lookup_join(members, clusters, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    cluster_sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    largest_cluster = F.max_by("root", F.struct("size", "root")).alias("largest")
    unresolved_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(F.count("*").alias("classes"), largest_cluster)
        .where("classes > 1")
    )
    return stage(
        lookup_join(members, unresolved_buckets, ["bucket"], "inner")
        .groupBy("node", "root", "weight")
        .agg(
            F.min("largest").alias("bucket"),
            F.max(F.col("root") != F.col("largest")).alias("straggler"),
        )
    )


def _prefixes(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one its text shares with a similar text in another cluster.

    The overlap is then limited to that shingle and more frequent ones, so the other text's weight is at most ``reach``.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = _build_occurrence_sets(batch["text"], width)
            exploded = batch.drop_columns("text").take(offsets_to_row_indices(offsets))
            yield exploded.append_column("shingle", pa.array(shingles.view(np.int64)))

    shingles = texts.mapInArrow(
        explode_shingles, texts.drop("text").schema.toNullable().add("shingle", "long")
    )
    spans_clusters = (F.min("root") < F.max("root")).alias("spans")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), spans_clusters)
        .where("spans")
        .drop("spans")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    return (
        lookup_join(shingles, disable_broadcast(shared_shingles), ["shingle"], "inner")
        .withColumn(
            "reach",
            F.floor(max_overlap * (1 + 1 / threshold) + _TOLERANCE) - F.col("weight"),
        )
        .where(F.col("reach") >= threshold * F.col("weight") - _TOLERANCE)
        .drop("holders")
    )


def _with_candidate_matches(
    prefixes: DataFrame, candidates: DataFrame, *group_cols: str
) -> DataFrame:
    """Join prefixes to the groups where a text from another cluster, with a compatible weight, may share the shingle."""
    bounds = [F.min("root"), F.max("root"), F.min("weight"), F.max("reach")]
    index = candidates.groupBy("shingle", *group_cols).agg(*bounds)
    index = index.toDF(
        "shingle", *group_cols, "low_root", "high_root", "lightest", "farthest"
    )
    may_match = "(root != low_root OR root != high_root) AND lightest <= reach AND weight <= farthest"
    return (
        lookup_join(prefixes, disable_broadcast(index), ["shingle"], "inner")
        .where(may_match)
        .select(*prefixes.columns, *group_cols)
    )


def _build_straggler_tiles(prefixes: DataFrame, tile_documents: int) -> DataFrame:
    """Co-locate each straggler with all its candidates, in tiles holding one block of texts and some probing stragglers."""
    prefixes = stage(_with_candidate_matches(prefixes, prefixes))
    members = prefixes.select("bucket", "node", "weight").distinct()
    block_counts = members.groupBy("bucket").agg(_tile_count(tile_documents))
    block_prefixes = stage(
        lookup_join(prefixes, block_counts, ["bucket"], "inner").withColumn(
            "bucket", F.xxhash64("bucket", _assign_tile())
        )
    )

    matches = _with_candidate_matches(
        prefixes.where("straggler").drop("bucket"), block_prefixes, "bucket"
    )
    probes = stage(matches.select("bucket", "node", "weight").distinct())
    tile_counts = probes.groupBy("bucket").agg(_tile_count(tile_documents))
    members = lookup_join(
        block_prefixes.select("bucket", "node").distinct(),
        tile_counts,
        ["bucket"],
        "inner",
    )
    probe_tiles = lookup_join(probes, tile_counts, ["bucket"], "inner").select(
        "bucket", "node", _assign_tile().alias("tile")
    )
    return probe_tiles.union(
        members.select("bucket", "node", F.explode(_all_tile_ids()))
    ).distinct()


def _links_in_tiles(
    tiles: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_keeping_groups(batches, "tile", "text"):
            shingles, offsets = _build_occurrence_sets(batch["text"], width)
            node_ids = batch["node"].to_numpy()
            root_indices = []
            for begin, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
                bounds = offsets[begin : end + 1]
                root_indices.append(
                    begin
                    + _label_components(
                        _find_similar_pairs(
                            shingles[bounds[0] : bounds[-1]], bounds, threshold
                        )
                    )
                )
            roots = node_ids[np.concatenate(root_indices)]
            yield pa.record_batch(
                {"node": node_ids[roots < node_ids], "root": roots[roots < node_ids]}
            )

    tile_texts = lookup_join(
        tiles.select(F.xxhash64("bucket", "tile").alias("tile"), "node"),
        texts,
        ["node"],
        "inner",
    )
    return (
        tile_texts.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(find_edges, "node long, root long")
    )


def _find_similar_pairs(
    elements: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the adjacency matrix of a tile's sets at the Jaccard threshold, using an incidence matrix product."""
    sizes = np.diff(offsets)
    order = np.argsort(elements)
    frequencies = np.diff(run_offsets(elements[order]))
    set_indices = offsets_to_row_indices(offsets)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    element_offsets = lengths_to_offsets(frequencies[frequencies > 1])
    overlaps = np.zeros((len(sizes), len(sizes)))
    chunk_size = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, len(element_offsets) - 1, chunk_size):
        bounds = element_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(bounds) - 1, len(sizes)), np.float32)
        incidence[
            offsets_to_row_indices(bounds), set_indices[bounds[0] : bounds[-1]]
        ] = 1
        overlaps += incidence.T @ incidence
    return overlaps >= threshold * (sizes + sizes[:, None] - overlaps) - _TOLERANCE


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given an adjacency matrix."""
    labels = np.arange(len(adjacency))
    while (
        (
            min_labels := np.minimum(
                np.where(adjacency, labels, len(labels)).min(axis=1), labels
            )
        )
        != labels
    ).any():
        labels = min_labels[min_labels]
    return labels
