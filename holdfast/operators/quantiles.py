"""Exact order statistics for multiple columns, without sorting or shuffling their values.

Spark's exact percentile collects all distinct values of a column in one task. Here, the first scan builds a
log-scale histogram, and each later scan subdivides only the buckets that contain a requested rank, until
each of them holds a single value. Two scans usually suffice, and only bucket aggregates are shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.numbers import log_bucket_index
from holdfast.functions.sql import double_array, literal_at, literal, quoted
from holdfast.operators.frames import aggregate, create_small_df

CELLS_PER_OCTAVE = 32
FINE_CELLS_PER_OCTAVE = 512
# Maximum number of buckets collected to the driver per scan, across all columns (about 360 MB).
MAX_CELLS = 10_000_000
# Approximate bucket limit for a refinement scan, shared among the ranges it subdivides.
REFINEMENT_CELLS = 2**20
# Subdivide buckets too coarse for equal-frequency binning if they hold more than this fraction of a column.
DENSE_CELL_FRACTION = 0.25


@dataclass(frozen=True)
class Histogram:
    """Non-empty buckets in ascending order, each with its count, minimum and maximum."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def locate(self, rank: int, tolerance: float) -> tuple[float, float, int]:
        """Return the bounds of the bucket containing ``rank`` and the rank's offset within it.

        The bounds collapse to a single value if the bucket's first or last rank is within ``tolerance``.
        """
        cumulative_counts = np.cumsum(self.counts)
        bucket = np.searchsorted(cumulative_counts, rank, side="right")
        low = float(self.lows[bucket])
        high = float(self.highs[bucket])
        before = int(rank - cumulative_counts[bucket] + self.counts[bucket])
        after = int(cumulative_counts[bucket] - 1 - rank)
        if min(before, after) <= tolerance:
            low = high = low if before <= after else high
        return low, high, before


def _histograms(
    df: DataFrame, array_expr: str, array_size: int, bucket_expr: str
) -> list[Histogram]:
    """Build one histogram per element of ``array_expr``; ``bucket_expr`` maps ``value`` and ``item`` to a bucket."""
    non_null_df = df.selectExpr(f"posexplode({array_expr}) AS (item, value)").where(
        "value IS NOT NULL"
    )
    buckets_df = aggregate(
        non_null_df,
        ["item", f"{bucket_expr} AS cell"],
        size="count(*)",
        low="min(value)",
        high="max(value)",
    )
    table = (
        buckets_df.limit(MAX_CELLS + 1)
        .toArrow()
        .sort_by([("item", "ascending"), ("cell", "ascending")])
    )
    if len(table) > MAX_CELLS:
        raise ValueError(
            f"the values fill more than {MAX_CELLS:,} cells; summarise fewer columns at a time"
        )
    starts = np.searchsorted(table["item"].to_numpy(), np.arange(1, array_size))
    parts = (
        np.split(table[name].to_numpy(), starts) for name in ("size", "low", "high")
    )
    return [Histogram(*arrays) for arrays in zip(*parts)]


class Distribution:
    """Distribution of non-null values in numeric columns. The input is scanned repeatedly, so materialize it first."""

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        cells_per_octave: int = CELLS_PER_OCTAVE,
    ):
        self._rows = df
        values_with_sentinel = f"array_append({double_array(columns)}, 0D)"
        *histograms, sentinel_histogram = _histograms(
            df,
            values_with_sentinel,
            len(columns) + 1,
            log_bucket_index("value", cells_per_octave),
        )
        self._histograms = dict(zip(columns, histograms))
        self.row_count = int(sentinel_histogram.counts.sum())

    def count(self, column: str) -> int:
        """Return the number of non-null values."""
        return int(self._histograms[column].counts.sum())

    def least_distinct_count(self, column: str) -> int:
        """Return a lower bound on the distinct count, based on the bucket bounds. Null counts as a value."""
        histogram = self._histograms[column]
        return len(np.union1d(histogram.lows, histogram.highs)) + (
            self.count(column) < self.row_count
        )

    def is_constant(self, column: str) -> bool:
        """Return whether the column has exactly one distinct non-null value."""
        histogram = self._histograms[column]
        return len(histogram.counts) == 1 and histogram.lows[0] == histogram.highs[0]

    def middle_ranks(self, column: str) -> list[int]:
        """Return the ranks of the two values averaged for the median, or an empty list if there are no values."""
        count = self.count(column)
        return [(count - 1) // 2, count // 2] if count else []

    def medians(self, columns: Iterable[str]) -> dict[str, float | None]:
        """Return the exact median of each column, or None for a column with no non-null values."""
        ranks = {column: self.middle_ranks(column) for column in columns}
        values = self.values_at(ranks)
        return {
            column: midpoint([values[column, rank] for rank in pair])
            for column, pair in ranks.items()
        }

    def values_at(
        self, ranks: Mapping[str, Iterable[int]], rank_error: float = 0
    ) -> dict[tuple[str, int], float]:
        """Return the values at the given zero-based ascending ranks, keyed by column and rank.

        A value's actual rank may be off by up to ``rank_error`` times the column's non-null count.
        """
        tolerances = {column: rank_error * self.count(column) for column in ranks}
        locations = {
            (column, rank): self._histograms[column].locate(rank, tolerances[column])
            for column in ranks
            for rank in ranks[column]
        }
        while unresolved := {
            key: location
            for key, location in locations.items()
            if location[0] < location[1]
        }:
            ranges = sorted(
                {
                    (column, low, high)
                    for (column, _), (low, high, _) in unresolved.items()
                }
            )
            refined = dict(
                zip(
                    ranges,
                    self._subdivide(ranges, max(REFINEMENT_CELLS // len(ranges), 256)),
                )
            )
            for (column, rank), (low, high, rank_in_bucket) in unresolved.items():
                locations[column, rank] = refined[column, low, high].locate(
                    rank_in_bucket, tolerances[column]
                )
        return {key: low + 0.0 for key, (low, _, _) in locations.items()}

    def cut_points(self, limit: int) -> dict[str, np.ndarray]:
        """Return up to ``limit`` values from each column that split it into roughly equal-frequency bins.

        Unlike sketch-based quantiles, the result does not depend on row order or partitioning.
        """
        ranges = []
        for column, histogram in self._histograms.items():
            is_dense = (histogram.counts * (limit + 1) > histogram.counts.sum()) & (
                histogram.lows < histogram.highs
            )
            if (
                histogram.counts[is_dense].sum()
                > DENSE_CELL_FRACTION * histogram.counts.sum()
            ):
                ranges.append(
                    (
                        column,
                        float(histogram.lows[is_dense][0]),
                        float(histogram.highs[is_dense][-1]),
                    )
                )
        cdfs = {
            column: (histogram.highs, np.cumsum(histogram.counts))
            for column, histogram in self._histograms.items()
        }
        for (column, low, _), refined in zip(
            ranges, self._subdivide(ranges, 16 * limit) if ranges else []
        ):
            values, ranks = cdfs[column]
            refined_ranks = ranks[values < low].max(initial=0) + np.cumsum(
                refined.counts
            )
            cdfs[column] = np.union1d(values, refined.highs), np.union1d(
                ranks, refined_ranks
            )
        return {
            column: values[_select_evenly_spaced_cuts(ranks, limit)]
            for column, (values, ranks) in cdfs.items()
        }

    def _subdivide(
        self, ranges: Sequence[tuple[str, float, float]], num_buckets: int
    ) -> list[Histogram]:
        in_range_exprs = ", ".join(
            f"if({quoted(column)} BETWEEN {literal(low)} AND {literal(high)}, double({quoted(column)}), NULL)"
            for column, low, high in ranges
        )
        start = literal_at((low for _, low, _ in ranges), "item")
        width = literal_at((high - low for _, low, high in ranges), "item")
        bucket_expr = f"floor((value - {start}) / {width} * {num_buckets})"
        return _histograms(
            self._rows, f"array({in_range_exprs})", len(ranges), bucket_expr
        )


def midpoint(pair: Sequence[float]) -> float | None:
    """Return the overflow-safe mean of two values, or None if ``pair`` is empty."""
    if not pair:
        return None
    return pair[0] if pair[0] == pair[1] else pair[0] / 2 + pair[1] / 2


def _select_evenly_spaced_cuts(ranks: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of up to ``limit`` evenly spaced ranks in an ascending array, excluding the last."""
    if len(ranks) <= limit + 1:
        return np.arange(len(ranks))[:-1]
    targets = ranks[-1] * np.arange(1, limit + 1) / (limit + 1)
    return np.unique(np.minimum(np.searchsorted(ranks, targets), len(ranks) - 2))


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no non-null values."""
    return Distribution(df, columns).medians(columns)


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], per_mille: Sequence[int], rank_error: float
) -> DataFrame:
    """Return one row per column and quantile level, with a column value within the relative ``rank_error``.

    With fine buckets, the first scan is usually accurate enough. It costs a third as much as ``percentile_approx``.
    """
    distribution = Distribution(df, columns, FINE_CELLS_PER_OCTAVE)
    counts = {column: distribution.count(column) for column in columns}
    ranks = {
        column: [
            max(count * level - 1, 0) // 1000 for level in sorted(per_mille) if count
        ]
        for column, count in counts.items()
    }
    values = distribution.values_at(ranks, rank_error)
    records = (
        {
            "feature": column,
            "per_mille": level,
            "value_count": count,
            "estimate": estimate,
        }
        for column, count in counts.items()
        for level, estimate in zip_longest(
            sorted(per_mille), sorted(values[column, rank] for rank in ranks[column])
        )
    )
    return create_small_df(
        df.sparkSession,
        records,
        "feature string, per_mille int, value_count bigint, estimate double",
    )
