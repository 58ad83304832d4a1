"""Product quantization to one byte per subvector, using k-means with norm-of-sum bounds (Newling and Fleuret, 2016).

Each subvector stores the distance to its assigned centroid and to the nearest other centroid, each tagged with the
iteration in which it was computed. The codebook history is also kept, so a bound is loosened by the centroids' net
displacement since that iteration. This norm of the summed updates never exceeds the sum of their norms.
A subvector whose bounds do not overlap keeps its centroid. Otherwise the distance to its centroid is recomputed, and
all centroids are scanned only if the bounds still overlap. The codes are identical to those of standard k-means.

Rows and their bounds are staged in the shared folder on every iteration. Only the per-centroid sums are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.batches import to_list_array
from holdfast.llm.corpus import stage
from holdfast.llm.text import to_binary_array, flatten_bytes
from holdfast.llm.vectors import inner_products, matrix, squared_norms

_BOUNDS_DTYPE = np.dtype(
    [("own", "<f4"), ("other", "<f4"), ("own_stamp", "u1"), ("other_stamp", "u1")]
)
_STATE_SCHEMA = (
    StructType()
    .add("code", "binary")
    .add("bounds", "binary")
    .add("rescans", "long")
    .add("error", "long")
)
# Bounds are stored in single precision, so comparisons allow for this relative error.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class QuantizationResult:
    """The encoded rows and the codebooks from every iteration, each indexed by subspace, centroid and dimension."""

    rows: DataFrame
    history: np.ndarray

    @property
    def codebooks(self) -> np.ndarray:
        """The final centroids, which the codes index into."""
        return self.history[-1]

    def decoded(self, code_col: str = "code") -> Column:
        """Reconstruct approximate vectors from a column of codes."""
        codebooks = self.codebooks
        parts, _, sub_dim = codebooks.shape

        @F.arrow_udf("array<long>")
        def decode(codes: pa.Array) -> pa.Array:
            centroids = codebooks[
                np.arange(parts), flatten_bytes(codes)[0].reshape(-1, parts)
            ]
            return to_list_array(
                parts * sub_dim * np.arange(len(codes) + 1), centroids.ravel()
            )

        return decode(code_col)


def quantize_vectors(
    df: DataFrame, parts: int = 16, entries: int = 64, iterations: int = 2
) -> QuantizationResult:
    """Train codebooks on the integer ``vector`` column of all rows. Add ``code``, squared ``error`` and ``rescans``.

    Vectors are split into ``parts`` subvectors. Each codebook is initialized from the ``entries`` rows with the
    smallest ``vec_id``, and is smaller if there are fewer rows. An iteration assigns each subvector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the floor of its mean.
    A final assignment pass follows the last iteration.

    Rows with a null vector are dropped; duplicates are kept. Equal ids are ordered by vector, and null ids sort last.
    Vectors, including empty ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Empty
    input gives empty codebooks. Other columns pass through, unless they share a name with an output or ``bounds``.
    """
    if not (0 < entries <= 256 and 0 <= iterations < 256):
        raise ValueError(
            "codes and stamps are single bytes: choose 1 to 256 entries and at most 255 rounds"
        )
    df = df.where(F.col("vector").isNotNull()).drop(*_STATE_SCHEMA.names)
    # Alias pass-through columns by position, since Spark cannot pass every column name to Python workers.
    state_df = df.toDF(
        *(
            name if name == "vector" else f"column_{i}"
            for i, name in enumerate(df.columns)
        )
    )
    schema = StructType([*state_df.schema, *_STATE_SCHEMA]).toNullable()

    sub_dim = math.ceil((df.select(F.max(F.size("vector"))).first()[0] or 1) / parts)
    seeds = (
        df.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .select("vector")
        .toArrow()["vector"]
    )
    history = (
        matrix(seeds.combine_chunks(), parts * sub_dim)
        .reshape(1, -1, parts, sub_dim)
        .swapaxes(1, 2)
    )
    for iterations_left in reversed(range(iterations + 1)):
        assigned_df = state_df.mapInArrow(partial(_assign_codes, history), schema)
        state_df = stage(assigned_df.drop("error" if iterations_left else "bounds"))
        if iterations_left:
            history = np.concatenate(
                [history, [_update_centroids(state_df, history[-1])]]
            )
    return QuantizationResult(
        state_df.toDF(*df.columns, "code", "rescans", "error"), history
    )


def net_displacements(history: np.ndarray) -> np.ndarray:
    """Return each centroid's net displacement since each iteration, indexed by iteration, subspace and centroid."""
    return np.sqrt(squared_norms((history[-1] - history).astype(float)))


def reassign_codes(
    subvectors: np.ndarray,
    codebooks: np.ndarray,
    drift: np.ndarray,
    codes: np.ndarray,
    bounds: np.ndarray,
):
    """Update ``codes`` and ``bounds``, indexed by row and subspace, in place. Return a mask of rescanned subvectors."""
    iteration = len(drift) - 1
    subspace = np.broadcast_to(np.arange(codes.shape[1]), codes.shape)
    # The other centroids' drift is bounded by the largest drift, or the second largest if this centroid moved most.
    second_max, max_drift = np.split(
        np.sort(np.pad(drift, [(0, 0), (0, 0), (1, 0)]))[..., -2:], 2, axis=-1
    )
    other_drift = np.where(drift == max_drift, second_max, max_drift)
    lower_bound = bounds["other"] * (1 - _TOLERANCE) - other_drift[
        bounds["other_stamp"], subspace, codes
    ] * (1 + _TOLERANCE)

    needs_scan = (bounds["own"] + drift[bounds["own_stamp"], subspace, codes]) * (
        1 + _TOLERANCE
    ) >= lower_bound
    assigned_dist = np.sqrt(
        squared_norms(
            subvectors[needs_scan] - codebooks[subspace[needs_scan], codes[needs_scan]]
        )
    )
    bounds["own"][needs_scan], bounds["own_stamp"][needs_scan] = (
        assigned_dist,
        iteration,
    )
    needs_scan[needs_scan.copy()] = (
        assigned_dist * (1 + _TOLERANCE) >= lower_bound[needs_scan]
    )

    for i, codebook in enumerate(codebooks):
        rows = np.flatnonzero(needs_scan[:, i])
        queries = subvectors[rows, i]
        query_idx = np.arange(len(rows))
        sq_dists = (
            squared_norms(queries)[:, None]
            + squared_norms(codebook)
            - 2 * inner_products(queries, codebook)
        )
        codes[rows, i] = nearest = sq_dists.argmin(axis=1)
        bounds["own"][rows, i] = np.sqrt(sq_dists[query_idx, nearest])
        sq_dists[query_idx, nearest] = np.iinfo(np.int64).max
        bounds["other"][rows, i], bounds["other_stamp"][rows, i] = (
            np.sqrt(sq_dists.min(axis=1)),
            iteration,
        )
    return needs_scan


def _assign_codes(
    history: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebooks = history[-1]
    drift = net_displacements(history)
    parts, _, sub_dim = codebooks.shape
    for chunk in (
        batch[i : i + _ROWS_PER_BATCH]
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        subvectors = matrix(chunk["vector"], parts * sub_dim).reshape(
            -1, parts, sub_dim
        )
        if len(history) == 1:
            # Zero bounds prune nothing, so the first iteration scans every subvector.
            codes = np.zeros((len(chunk), parts), np.uint8)
            bounds = np.zeros((len(chunk), parts), _BOUNDS_DTYPE)
            rescans = 0
        else:
            codes, bounds = (
                flatten_bytes(chunk[name])[0].reshape(len(chunk), -1).copy()
                for name in ("code", "bounds")
            )
            bounds = bounds.view(_BOUNDS_DTYPE)
            rescans = chunk["rescans"].to_numpy()
        rescans = rescans + reassign_codes(
            subvectors, codebooks, drift, codes, bounds
        ).sum(axis=1)
        error = squared_norms(subvectors - codebooks[np.arange(parts), codes]).sum(
            axis=1
        )
        passthrough = {
            name: chunk[name]
            for name in chunk.schema.names
            if name not in _STATE_SCHEMA.names
        }
        yield pa.record_batch(
            passthrough
            | dict(
                zip(
                    _STATE_SCHEMA.names,
                    (_packed(codes), _packed(bounds), rescans, error),
                )
            )
        )


def _packed(array: np.ndarray) -> pa.Array:
    return to_binary_array(
        array.view(np.uint8).ravel(), array[0].nbytes * np.arange(len(array) + 1)
    ).cast(pa.binary())


def _update_centroids(state_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute each non-empty cluster's centroid as its floored mean. Collects at most one row per centroid."""
    parts, _, sub_dim = codebooks.shape
    exploded_df = state_df.select(
        "vector",
        "code",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    sums = [
        F.sum(F.coalesce(F.get("vector", F.col("part") * sub_dim + i), F.lit(0)))
        for i in range(sub_dim)
    ]
    updated = codebooks.copy()
    stats_df = exploded_df.groupBy(
        "part", F.substring("code", F.col("part") + 1, 1)
    ).agg(F.count("*"), F.array(*sums))
    for subspace, (code,), cluster_size, cluster_sum in stats_df.collect():
        updated[subspace, code] = np.array(cluster_sum) // cluster_size
    return updated
