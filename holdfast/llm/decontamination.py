"""Detect benchmark contamination in documents, using only built-in DataFrame functions.

Benchmark items are short and documents can be long, so Jaccard similarity is a poor measure. This module uses
*containment* instead: the fraction of an item's shingles that appear in the document. Each value of the item's
bottom-k MinHash signature appears in the document with that probability, regardless of document size.

Items are partitioned by size, in powers of two. Items with fewer words than the shingle width get one partition per
length, with shingles of exactly that length. A partition's upper size bound limits how many shingles a contained item
can be missing. Signatures are slightly longer than that limit, so a contained item always shares signature values
with the document and there are no false negatives. A partition's largest signature value is its ``ceiling``. A
document's signature is all of its hashes up to the ceilings of the partitions whose items it is long enough to contain.
Candidate pairs that share enough values are then verified against the actual shingles.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import (
    DOC_KEY,
    left_join_by_doc_key,
    disable_broadcast,
    select_keyed_texts,
    stage,
)
from holdfast.llm.text import UNSPACED_CHAR_CLASS
from holdfast.operators.frames import lookup_join

MAX_BROADCAST_BYTES = 64 << 20
# Maximum number of 64-bit rows in a Bloom filter. This is about 40 MB to broadcast and is sized for 8 million hashes.
MAX_FILTER_ROWS = 1 << 20
_BYTES_PER_ROW = 96
_EXTRA_SIGNATURE_VALUES = 3
# Shingles shared by more items than this (e.g. boilerplate) enter signatures last, as they would match all those items.
_COMMON_SHINGLE_ITEMS = 16

# Listing a-z first lets most letters skip the other character class checks.
_WORD_PATTERN = rf"[a-z[\pL\pN&&[^{UNSPACED_CHAR_CLASS}]]][a-z[\pL\pN\pM&&[^{UNSPACED_CHAR_CLASS}]]]*|[\pL\pN]\pM*"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Pair each document key with every benchmark item (``item_id``, ``text``) whose ``containment`` meets the threshold.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. An item with
    fewer than ``width`` words must match in full, and an item with no words never matches. An id with multiple texts
    gets its highest containment. Item signatures and item shingles are each broadcast if they fit in
    ``max_broadcast_bytes``. Otherwise a shuffle join is used, with the document side pre-filtered by a Bloom filter.
    """
    items = stage(_build_item_shingles(benchmark, width, threshold))
    partitions = _collect_size_partitions(items)
    spans = F.lit(sorted({partition.span for partition in partitions} or {width}))

    num_values = sum(partition.signature_values for partition in partitions)
    texts = select_keyed_texts(docs)
    signatures = items.where("in_signature").select("hash", "item", "place", "needed")
    hashes = (
        _explode_shingles(texts, spans)
        .where(F.col("hash") <= _partition_upper_bound(partitions))
        .select(*DOC_KEY, "hash")
    )
    hashes, signatures = _prepare_join_sides(
        hashes,
        signatures,
        num_values,
        num_values * _BYTES_PER_ROW <= max_broadcast_bytes,
    )
    candidates = stage(
        hashes.join(signatures, "hash")
        .groupBy(*DOC_KEY, "item", "needed")
        .agg(F.count_distinct("place").alias("common"))
        .where("common >= needed")
        .select(*DOC_KEY, "item")
    )

    can_broadcast = (
        sum(partition.bytes for partition in partitions) <= max_broadcast_bytes
    )
    candidate_shingles = _explode_shingles(
        texts.join(disable_broadcast(candidates), DOC_KEY, "left_semi"), spans
    )
    shingles, items = _prepare_join_sides(
        candidate_shingles,
        items,
        sum(partition.shingles for partition in partitions),
        can_broadcast,
    )
    matched_shingles = shingles.select(*DOC_KEY, "shingle").join(
        items.select("shingle"), "shingle", "left_semi"
    )
    expected_shingles = candidates.join(
        items.select("item", "item_id", "size", "required", "shingle"), "item"
    )
    return (
        expected_shingles.join(matched_shingles, [*DOC_KEY, "shingle"], "left_semi")
        .groupBy(*DOC_KEY, "item", "item_id", "size", "required")
        .agg(F.count("*").alias("found"))
        .where("found >= required")
        .groupBy(*DOC_KEY, "item_id")
        .agg(F.max(F.col("found") / F.col("size")).alias("containment"))
    )


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, the highest ``containment`` (0 if clean) and ``leaks``, the matched items sorted by id.

    Null and empty texts are clean, as is every document if the benchmark is empty. Each row is evaluated on its own
    text, even if its id is null or duplicated. Empty input returns no rows. Very long texts are searched in full: a
    single task holds the words in memory and streams the shingles.
    """
    leaks = F.array_sort(F.collect_list(F.struct("item_id", "containment"))).alias(
        "leaks"
    )
    leaks_by_doc = (
        find_leaks(docs, benchmark, **options)
        .groupBy(DOC_KEY)
        .agg(F.max("containment").alias("containment"), leaks)
    )
    return left_join_by_doc_key(docs, stage(leaks_by_doc)).withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "containment": F.coalesce("containment", F.lit(0.0)),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def with_item_fragments(benchmark: DataFrame, min_words: int = 5) -> DataFrame:
    """Return the items plus, under the same ids, the fragments that may remain after lines are removed from a document.

    A fragment is a line with at least ``min_words`` words, or a shorter line joined with enough subsequent short lines
    to reach that count. Fragments shared by multiple items, such as boilerplate questions, are not evidence of
    contamination and are dropped.
    """
    lines = _with_item_key(benchmark).select(
        "item", "item_id", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    lines = (
        lines.withColumn("words", _extract_words())
        .withColumn("size", F.size("words"))
        .where("size > 0")
    )
    length_window = Window.partitionBy("item", F.col("size") >= min_words)
    fragments = (
        lines.withColumn(
            "start", F.sum("size").over(length_window.orderBy("line")) - F.col("size")
        )
        .withColumn(
            "run",
            F.collect_list("words").over(
                length_window.orderBy("start").rangeBetween(0, min_words - 1)
            ),
        )
        .where(F.size(F.flatten("run")) >= min_words)
    )
    id_ranges = fragments.groupBy(F.array_join(F.flatten("run"), " ")).agg(
        F.min("item_id"), F.max("item_id")
    )
    unique_fragments = id_ranges.toDF("text", "item_id", "last_id").where(
        "item_id <=> last_id"
    )
    return benchmark.select("item_id", "text").union(
        unique_fragments.select("item_id", "text")
    )


def _with_item_key(benchmark: DataFrame) -> DataFrame:
    """Deduplicate the items and add a surrogate key, ``item``, that distinguishes texts with the same id."""
    return benchmark.select(
        "item_id", "text", F.md5(F.to_json(F.struct("item_id", "text"))).alias("item")
    ).distinct()


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _explode_shingles(texts: DataFrame, spans: Column) -> DataFrame:
    """Return one row per ``shingle`` for each ``span`` (width in words), with its ``hash`` and the text's ``words``."""
    words = F.col("words")
    span = F.col("span")
    start = F.col("start")
    ngram = F.slice(words, start, span)
    return (
        texts.withColumn("words", _extract_words())
        .drop("text")
        .withColumn("span", F.explode(F.when(F.size(words) > 0, spans)))
        .withColumn(
            "start",
            F.explode(
                F.when(
                    F.size(words) >= span,
                    F.sequence(F.lit(1), F.size(words) - span + 1),
                )
            ),
        )
        .withColumns({"hash": F.xxhash64(ngram), "shingle": F.array_join(ngram, " ")})
    )


def _build_item_shingles(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each item's distinct shingles, with signature membership and the match counts a document must reach."""

    def required_matches(size: Column) -> Column:
        return F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1))

    exploded = _explode_shingles(
        _with_item_key(benchmark), F.array(F.least(F.size("words"), F.lit(width)))
    )
    shingles = exploded.select("item", "item_id", "span", "shingle", "hash").distinct()
    boilerplate_flags = shingles.groupBy("hash").agg(
        (F.count("*") > _COMMON_SHINGLE_ITEMS).alias("stock")
    )
    item_window = Window.partitionBy("item")
    size = F.col("size")
    upper_size = F.col("upper_size")
    signature_length = F.least(
        upper_size - required_matches(upper_size) + _EXTRA_SIGNATURE_VALUES, size
    )
    return (
        lookup_join(shingles, boilerplate_flags, ["hash"], "inner")
        .withColumn("size", F.count("*").over(item_window))
        .withColumn(
            "place",
            F.row_number().over(item_window.orderBy("stock", "hash", "shingle")),
        )
        .withColumn("upper_size", F.pow(2, F.ceil(F.log2(size))).cast("long"))
        .withColumn("required", required_matches(size))
        .withColumn("in_signature", F.col("place") <= signature_length)
        .withColumn("needed", signature_length - (size - F.col("required")))
    )


def _collect_size_partitions(items: DataFrame) -> list[Row]:
    """Collect partition statistics: at most one row per power of two, plus one per length below the shingle width."""
    return (
        items.groupBy("span", "upper_size")
        .agg(
            F.min(F.col("required") + F.col("span") - 1).alias("least_words"),
            F.max(F.when(F.col("in_signature"), F.col("hash"))).alias("ceiling"),
            F.count_if("in_signature").alias("signature_values"),
            F.count("*").alias("shingles"),
            F.sum(F.octet_length("shingle") + _BYTES_PER_ROW).alias("bytes"),
        )
        .collect()
    )


def _partition_upper_bound(partitions: list[Row]) -> Column:
    min_long = F.lit(-(2**63))
    span = F.col("span")
    num_words = F.size("words")
    ceilings = (
        F.when((span == p.span) & (num_words >= p.least_words), F.lit(p.ceiling))
        for p in partitions
    )
    return F.greatest(min_long, min_long, *ceilings)


def _prepare_join_sides(
    probe_df: DataFrame, build_df: DataFrame, num_keys: int, small: bool
) -> tuple[DataFrame, DataFrame]:
    """Prepare a join on ``hash`` or its shingle: broadcast ``build_df`` if small, else Bloom-filter ``probe_df``."""
    if small:
        return probe_df, F.broadcast(build_df)
    slot = F.pmod("hash", F.lit(min(num_keys // 2 + 1, MAX_FILTER_ROWS)))
    bit_mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (
            F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
            for shift in (24, 30, 36, 42)
        ),
    )
    bloom_filter = build_df.groupBy(slot.alias("slot")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_contain = (slot == F.col("slot")) & (
        F.col("bits").bitwiseAND(bit_mask) == bit_mask
    )
    return probe_df.join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    ), disable_broadcast(build_df)
