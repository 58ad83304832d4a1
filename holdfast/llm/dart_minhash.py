"""DartMinHash (Christiani, 2020): signatures whose per-coordinate collision rate is the weighted Jaccard similarity.

Each element has a weight-by-rank quarter plane of pseudorandom points (*darts*), seeded only by that element. A dart
hits a weighted set if its weight is below the element's weight in the set. Each dart is hashed to one signature
coordinate, which keeps the hit with the lowest rank. The plane is divided into regions that double in size, and each
region into areas that hold one dart on average, so only areas near the set are visited. For k coordinates, the cost
is the set size plus k log k darts, rather than their product.
"""

from collections.abc import Iterator
from math import exp, factorial, log

import numpy as np

from holdfast.llm.arrays import (
    GOLDEN_RATIO,
    splitmix64,
    offsets_to_row_indices,
    concat_ranges,
)

_POISSON_CDF = np.cumsum([exp(-1) / factorial(count) for count in range(16)])


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of length ``num_hashes`` for each row of distinct 64-bit elements with positive weights.

    An empty row gets an all-zero signature.
    """
    num_rows = len(offsets) - 1
    row_indices = offsets_to_row_indices(offsets)
    total_weights = np.bincount(row_indices, weights, num_rows)
    signatures = np.zeros(num_rows * num_hashes, np.uint64)
    min_ranks = np.full(num_rows * num_hashes, np.inf)
    # This dart count leaves a coordinate empty in about one in seven sets. Those sets retry with twice as many darts.
    num_darts = num_hashes * (log(num_hashes) + 2)
    pending = np.arange(len(elements))
    while len(pending):
        pending_rows = row_indices[pending]
        for positions, ranks, fingerprints in _generate_darts(
            elements[pending], weights[pending], num_darts / total_weights[pending_rows]
        ):
            slots = pending_rows[positions] * num_hashes + (
                (fingerprints >> 32) * np.uint64(num_hashes) >> 32
            ).astype(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            min_indices = np.flatnonzero(min_ranks[slots] == ranks)
            signatures[slots[min_indices]] = fingerprints[min_indices]
        incomplete = np.isinf(min_ranks).reshape(num_rows, num_hashes).any(axis=1)
        num_darts = 2 * num_darts
        pending = pending[incomplete[pending_rows]]
    return signatures.reshape(num_rows, num_hashes)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> Iterator[tuple]:
    """Yield (element positions, ranks, fingerprints) per region, for the darts within the weight and rank limits."""
    for weight_level in range(int(weights.max() + 1).bit_length()):
        min_weight = 2**weight_level - 1
        active = np.flatnonzero(weights > min_weight)
        for rank_level in range(int(max_ranks[active].max(initial=0) + 1).bit_length()):
            min_rank = 2**rank_level - 1
            width = 2.0 ** (weight_level - rank_level)
            height = 2.0 ** (rank_level - weight_level)
            active = active[max_ranks[active] > min_rank]
            column_limit = (weights[active] - min_weight) / width
            row_limit = (max_ranks[active] - min_rank) / height
            num_columns = np.minimum(np.ceil(column_limit), 2**rank_level).astype(
                np.int64
            )
            num_rows = np.minimum(np.ceil(row_limit), 2**weight_level).astype(np.int64)

            element_idx = np.repeat(np.arange(len(active)), num_columns * num_rows)
            column, row = np.divmod(
                concat_ranges(0, num_columns * num_rows), num_rows[element_idx]
            )
            region_seeds = splitmix64(
                elements[active] * GOLDEN_RATIO
                + np.uint64(weight_level << 8 | rank_level)
            )
            area_seeds = splitmix64(
                region_seeds[element_idx]
                + (column << 32 | row).astype(np.uint64) * GOLDEN_RATIO
            )
            dart_counts = _POISSON_CDF.searchsorted(area_seeds * 2.0**-64)

            area_idx = np.repeat(np.arange(len(area_seeds)), dart_counts)
            dart_hashes = splitmix64(
                area_seeds[area_idx]
                + concat_ranges(1, dart_counts).astype(np.uint64) * GOLDEN_RATIO
            )
            x = column[area_idx] + (dart_hashes >> 32) * 2.0**-32
            y = row[area_idx] + dart_hashes.astype(np.uint32) * 2.0**-32
            element_idx = element_idx[area_idx]
            hits = np.flatnonzero(
                (x < column_limit[element_idx]) & (y < row_limit[element_idx])
            )
            yield active[element_idx[hits]], min_rank + y[hits] * height, splitmix64(
                dart_hashes[hits]
            )
