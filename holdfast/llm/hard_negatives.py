"""Mine hard negatives: rows with a different label that score almost as high against an anchor as its positives do.

Positives and negatives are found by the same exact top-k search within score windows. Rows are hash-partitioned by id
into shards, and anchors into blocks. Both are bounded in size, so skewed labels or duplicates cannot overload a task.
Each task builds a range tree for one shard and queries it with one block. Shards are searched in waves of increasing
size. Each wave starts from the windows narrowed by earlier waves, so it prunes more and emits few rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.batches import list_offsets, factorize
from holdfast.llm.corpus import disable_broadcast, stage
from holdfast.llm.range_tree import HIGHEST, LOWEST, RangeTree, ScoreWindows
from holdfast.llm.vectors import matrix
from holdfast.operators.frames import lookup_join

ROWS_PER_SHARD = 1 << 15
ANCHORS_PER_BLOCK = 1 << 15
_MIN_ROWS = 4096
_WAVE_GROWTH = 16
_ANCHORS_PER_TRAVERSAL = 2048
_WINDOW_KEY = ["anchor_id", "window"]


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    shard_rows: int = ROWS_PER_SHARD,
    block_anchors: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """Build training triplets from rows with an integer ``vec_id``, a ``label`` and an integer ``vector``.

    Rows are ranked by their inner product with the anchor, descending, with ties broken by smaller id. An anchor's
    positives are the top-ranked other rows with the same label. Each positive is paired with the top-ranked rows of
    other labels whose scores fall within ``percent_range`` of its own. The result has ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector are dropped, and other columns are ignored. Rows are deduplicated by id,
    keeping the first by label and vector. Short and empty vectors are zero-padded. A positive with a negative score
    has an empty window, and input without anchors returns no rows. ``shard_rows`` and ``block_anchors`` limit memory
    use and do not affect the result.
    """
    valid_df = df.select(
        F.col("vec_id").cast("long"), "label", "vector", is_anchor.alias("anchor")
    )
    valid_df = valid_df.dropna(subset=["vec_id", "label", "vector"])
    first_record = F.min(F.struct("label", "vector", "anchor")).alias("first")
    valid_df = stage(
        valid_df.groupBy("vec_id").agg(first_record).select("vec_id", "first.*")
    )
    num_rows, num_anchors, dimension = valid_df.select(
        F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))
    ).first()
    # Smaller shards prune less, but having only a few full-size shards would leave most cores idle.
    shard_rows = min(
        shard_rows,
        max(
            math.ceil(num_rows / df.sparkSession.sparkContext.defaultParallelism),
            _MIN_ROWS,
        ),
    )
    num_shards = math.ceil(num_rows / shard_rows) or 1
    num_blocks = math.ceil(num_anchors / block_anchors) or 1

    by_label = valid_df.groupBy("label").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards"),
        F.ceil(F.count_if("anchor") / block_anchors).alias("blocks"),
    )
    positive_candidates = lookup_join(
        valid_df, by_label.where("blocks > 0"), ["label"], "inner"
    ).withColumn("grid", F.xxhash64("label"))
    unbounded_windows = valid_df.where("anchor").select(
        "vec_id", F.lit(0).cast("long"), F.lit(LOWEST), F.lit(HIGHEST)
    )
    positive_pairs = _ShardedSearch(
        positive_candidates, num_shards, dimension, same_label=True, size=positives
    ).best(unbounded_windows)

    # Use decimals to keep the window bounds exact for any score.
    min_score, max_score = (
        F.col("score").cast("decimal(20, 0)") * percent / 100
        for percent in percent_range
    )
    windows = positive_pairs.select(
        "anchor_id",
        "vec_id",
        F.ceil(min_score).cast("long"),
        F.floor(max_score).cast("long"),
    )
    negative_candidates = valid_df.withColumns(
        {"grid": F.lit(0), "shards": F.lit(num_shards), "blocks": F.lit(num_blocks)}
    )
    negative_hits = _ShardedSearch(
        negative_candidates, num_shards, dimension, same_label=False, size=negatives
    ).best(windows)

    positive_pairs = positive_pairs.selectExpr(
        "anchor_id", "vec_id AS window", "score AS positive_score"
    )
    output_exprs = (
        "window AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
    return negative_hits.join(
        disable_broadcast(positive_pairs), _WINDOW_KEY
    ).selectExpr("anchor_id", *output_exprs)


@dataclass(frozen=True)
class _ShardedSearch:
    """Top-k search of anchors against the rows in the same ``grid``, which is split into ``shards`` and ``blocks``."""

    rows: DataFrame
    most_shards: int
    dimension: int
    same_label: bool
    size: int

    def best(self, windows: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``score`` and ``rank`` for the top rows of each window (anchor id, window id, low, high)."""
        windows = windows.toDF(*_WINDOW_KEY, "low", "high").where("low <= high")
        top_hits = self._ranked(self._wave(windows, 0, _WAVE_GROWTH))
        shards_searched = _WAVE_GROWTH
        while shards_searched < self.most_shards:
            cutoffs = top_hits.where(F.col("rank") == self.size).select(
                *_WINDOW_KEY, "score"
            )
            narrowed = windows.join(
                disable_broadcast(cutoffs), _WINDOW_KEY, "left"
            ).withColumn("low", F.greatest("low", "score"))
            new_hits = self._wave(
                narrowed, shards_searched, shards_searched * _WAVE_GROWTH
            )
            top_hits = self._ranked(top_hits.drop("rank").unionByName(new_hits))
            shards_searched = shards_searched * _WAVE_GROWTH
        return top_hits

    def _ranked(self, hits: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(_WINDOW_KEY).orderBy(F.desc("score"), "vec_id")
        )
        return stage(hits.withColumn("rank", rank).where(F.col("rank") <= self.size))

    def _wave(self, windows: DataFrame, start_shard: int, end_shard: int) -> DataFrame:
        dimension = self.dimension
        same_label = self.same_label
        top_k = self.size
        shard_id, block_id = (
            F.pmod(F.xxhash64("vec_id"), F.col(count_col))
            for count_col in ("shards", "blocks")
        )
        shards = self.rows.withColumn("shard", shard_id).where(
            F.col("shard").between(start_shard, end_shard - 1)
        )
        shards = shards.withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        )

        window_list = F.collect_list(F.struct("window", "low", "high")).alias("windows")
        anchor_windows = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            window_list
        )
        anchors = self.rows.where(
            F.col("anchor") & (F.col("shards") > start_shard)
        ).join(disable_broadcast(anchor_windows), "vec_id")
        wave_shard_ids = F.sequence(
            F.lit(start_shard).cast("long"), F.least("shards", F.lit(end_shard)) - 1
        )
        anchors = anchors.withColumn("block", block_id).withColumn(
            "shard", F.explode(wave_shard_ids)
        )

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(
                shard.sort_by("vec_id"), block, dimension, same_label, top_k
            )

        hits_schema = "anchor_id long, window long, vec_id long, score long"
        return (
            _group_by_cell(shards)
            .cogroup(_group_by_cell(anchors, "windows"))
            .applyInArrow(search, hits_schema)
        )


def _group_by_cell(df: DataFrame, *extra_cols: str):
    # Both sides of the cogroup derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    columns = ["grid", "shard", "block", "vec_id", "label", "vector", *extra_cols]
    # The search costs far more than its input size suggests, so AQE must not coalesce these partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.select(*(F.col(name).alias(name) for name in columns))
        .repartition(num_partitions, *columns[:3])
        .groupBy(columns[:3])
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, dimension: int, same_label: bool, top_k: int
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    anchor_ids = block["vec_id"].to_numpy()
    labels, _ = factorize(
        pa.concat_arrays(
            [shard["label"].combine_chunks(), block["label"].combine_chunks()]
        )
    )
    labels, anchor_labels = np.split(labels, [len(ids)])
    tree = RangeTree(matrix(shard["vector"].combine_chunks(), dimension))
    hits = [np.zeros((4, 0), np.int64)]
    for offset in range(0, len(block), _ANCHORS_PER_TRAVERSAL):
        batch = block.slice(offset, _ANCHORS_PER_TRAVERSAL)
        window_ids, low, high = _build_window_matrices(
            batch["windows"].combine_chunks()
        )

        def is_eligible(
            query: np.ndarray, point: np.ndarray, offset: int = offset
        ) -> np.ndarray:
            labels_match = anchor_labels[offset + query] == labels[point]
            return (labels_match == same_label) & (
                anchor_ids[offset + query] != ids[point]
            )

        tree.search(
            matrix(batch["vector"].combine_chunks(), dimension),
            windows := ScoreWindows(low, high, top_k),
            is_eligible,
        )
        query, window, point, score = windows.found()
        hits.append(
            np.stack(
                [
                    anchor_ids[offset + query],
                    window_ids[query, window],
                    ids[point],
                    score,
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), [*_WINDOW_KEY, "vec_id", "score"])


def _build_window_matrices(windows: pa.Array) -> np.ndarray:
    """Return matrices of window ids, lower bounds and upper bounds: one row per anchor, padded with empty windows."""
    counts = np.diff(list_offsets(windows))
    matrices = np.tile(
        np.array([0, HIGHEST, LOWEST])[:, None, None], (1, len(counts), counts.max())
    )
    matrices[:, np.arange(counts.max()) < counts[:, None]] = [
        field.to_numpy() for field in windows.flatten().flatten()
    ]
    return matrices
