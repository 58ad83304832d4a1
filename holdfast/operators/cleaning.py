"""Feature matrix cleaning: deduplication, null imputation, range clipping and winsorization."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import HOLDING_MONTH_KEY
from holdfast.functions.sql import literal, quoted
from holdfast.operators.frames import (
    aggregate,
    collect_bounded,
    with_columns,
    first_per_key,
    create_small_df,
)
from holdfast.operators.profiling import compute_modes
from holdfast.operators.quantiles import Distribution, medians, midpoint
from holdfast.session import run_concurrently
from holdfast.settings import WINSORIZE_FRACTIONS
from holdfast.sources.tables import SCHEMAS, materialize

log = logging.getLogger(__name__)

MAX_FEATURES = 100_000

# The valid range of a measure whose name contains all of the keywords. The first match applies.
VALID_RANGES = (
    (("discount", "pct"), (-math.inf, 1.0)),
    (("delta", "usage", "pct"), (-100.0, math.inf)),
    (("upsell",), (0.0, math.inf)),
)


def deduplicate_export(export_df: DataFrame) -> DataFrame:
    """Keep the first row per holding and month by ``line_no``, counting its duplicates in ``dropped_rows``."""
    return first_per_key(
        export_df, HOLDING_MONTH_KEY, ["line_no"], dropped_rows="count(*) - 1"
    )


def deduplicate_and_materialize(export_df: DataFrame) -> DataFrame:
    """Materialize the result of ``deduplicate_export``. Warn on duplicates, since they indicate a data issue."""
    deduplicated_df = materialize(deduplicate_export(export_df))
    dropped_count = (
        aggregate(deduplicated_df, [], total="sum(dropped_rows)").first().total
    )
    if dropped_count:
        log.warning("dropped %d rows that repeat a holding and month", dropped_count)
    return deduplicated_df


def compute_fill_values(
    df: DataFrame, measures: Sequence[str], categories: Sequence[str]
) -> dict:
    """Compute the median of each measure and the mode of each flag or categorical column."""
    median_values, mode_values = run_concurrently(
        df.sparkSession,
        lambda: medians(df, measures),
        lambda: compute_modes(df, categories),
    )
    return median_values | mode_values


def fill_nulls(df: DataFrame, values: Mapping[str, str | float | None]) -> DataFrame:
    """Replace each column's nulls. Unlike ``fillna``, a fractional value widens an integer column."""
    return with_columns(
        df,
        **{
            name: f"coalesce({quoted(name)}, {literal(value)})"
            for name, value in values.items()
        },
    )


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's nulls with its exact median."""
    return fill_nulls(df, medians(df, columns))


def get_valid_range(feature: str) -> tuple[float, float]:
    """Return the minimum and maximum valid values of a feature, based on its name."""
    matches = (
        bounds
        for keywords, bounds in VALID_RANGES
        if all(keyword in feature for keyword in keywords)
    )
    return next(matches, (-math.inf, math.inf))


@dataclass(frozen=True)
class FeatureTreatment:
    """Preprocessing for one feature: impute nulls, clip to the valid range, then winsorize."""

    feature: str
    fill_value: float | None = None
    lower_cap: float | None = None
    upper_cap: float | None = None

    def sql(self) -> str:
        """Build the treatment's SQL. ``least`` and ``greatest`` ignore null caps; unimputed nulls stay null."""
        clipped = imputed = (
            f"coalesce(double({quoted(self.feature)}), {literal(self.fill_value)})"
        )
        for low, high in (
            get_valid_range(self.feature),
            (self.lower_cap, self.upper_cap),
        ):
            clipped = f"least(greatest({clipped}, {literal(low)}), {literal(high)})"
        return f"if({imputed} IS NULL, NULL, {clipped})"


def fit_treatments(
    df: DataFrame,
    features: Sequence[str],
    fill_gaps: bool,
    tail_fractions: Mapping[str, float] = WINSORIZE_FRACTIONS,
) -> list[FeatureTreatment]:
    """Compute each feature's exact winsorization caps and, if ``fill_gaps``, its median for imputation.

    The caps are order statistics of the imputed and clipped column. Clipping preserves order, and imputation
    only inserts copies of the median in the middle, so one search of the raw column finds all of them.
    """
    distribution = Distribution(df, features)

    def get_cap_ranks(feature: str) -> list[int | None]:
        """Return the ranks of both caps in the raw column; None means the cap falls on an imputed value."""
        count = distribution.count(feature)
        if not count or feature not in tail_fractions:
            return []
        imputed_count = distribution.row_count - count if fill_gaps else 0
        tail_count = math.floor(
            Fraction(str(tail_fractions[feature])) * (count + imputed_count)
        )
        return (
            [tail_count, count - 1 - tail_count]
            if 2 * tail_count < count
            else [None, None]
        )

    median_ranks = {
        feature: distribution.middle_ranks(feature) if fill_gaps else []
        for feature in features
    }
    cap_ranks = {feature: get_cap_ranks(feature) for feature in features}
    values = distribution.values_at(
        {
            feature: {*median_ranks[feature], *cap_ranks[feature]} - {None}
            for feature in features
        }
    )
    treatments = []
    for feature in features:
        median = midpoint([values[feature, rank] for rank in median_ranks[feature]])
        low, high = get_valid_range(feature)
        caps = (
            min(max(values.get((feature, rank), median), low), high)
            for rank in cap_ranks[feature]
        )
        treatments.append(FeatureTreatment(feature, median, *caps))
    return treatments


def apply_treatments(
    df: DataFrame, treatments: Sequence[FeatureTreatment]
) -> DataFrame:
    """Apply treatments, which may have been fitted on a different dataset."""
    return with_columns(
        df, **{treatment.feature: treatment.sql() for treatment in treatments}
    )


def treatments_to_table(
    spark: SparkSession, treatments: Sequence[FeatureTreatment]
) -> DataFrame:
    """Serialize treatments to a ``model_preparation`` table."""
    return create_small_df(spark, map(vars, treatments), SCHEMAS["model_preparation"])


def treatments_from_table(df: DataFrame) -> list[FeatureTreatment]:
    """Load treatments from a ``model_preparation`` table."""
    df = df.select(*(field.name for field in fields(FeatureTreatment)))
    return [
        FeatureTreatment(*row)
        for row in collect_bounded(df, MAX_FEATURES, "treated features")
    ]
