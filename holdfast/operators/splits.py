"""Dataset splits by time and by customer, so that models are evaluated on unseen data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.columns import TARGET_COLUMN
from holdfast.functions.sql import literal
from holdfast.operators.frames import aggregate, with_columns, lookup_join
from holdfast.settings import HOLDOUT_FRACTION, LABEL_MAX_LEAD_MONTHS, RETRAIN_START

# Parents are ranked within 2^14 hash buckets (slices). The bucket offset table is broadcast: it has at
# most that many rows per seed and stratum, regardless of the number of parents.
SLICE_BITS = 14


def newest_month(df: DataFrame) -> date | None:
    """Return the latest ``month_start``, or None if the DataFrame is empty."""
    return aggregate(df, [], newest="max(month_start)").first().newest


def with_latest_month(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Add the latest month of ``source_df`` (default: ``df``) as ``newest_month``."""
    latest_month_df = aggregate(
        df if source_df is None else source_df, [], newest="max(month_start)"
    )
    return df.withColumn("newest_month", latest_month_df.scalar())


def in_training_window(latest_month_expr: str) -> str:
    """Return a SQL predicate for the retraining window: months old enough for their labels to be known."""
    return f"month_start BETWEEN {literal(RETRAIN_START)} AND add_months({latest_month_expr}, -{LABEL_MAX_LEAD_MONTHS})"


def shuffle_parents(
    df: DataFrame, seeds: Sequence[int], stratified: bool = True
) -> DataFrame:
    """Return one row per parent and seed, with its random 1-based rank (``place``) out of ``stratum_size``.

    Strata are defined by ``ever_churned``, which is false for all parents unless ``stratified`` is set.
    The order depends only on the IDs and the seed, and each task ranks only a small subset of the parents.
    """
    churned_expr = (
        f"coalesce(max({TARGET_COLUMN} = 1), false)" if stratified else "false"
    )
    parents_df = aggregate(
        df.where("parent_id IS NOT NULL"), ["parent_id"], ever_churned=churned_expr
    )
    hashed_df = parents_df.selectExpr(
        "*", f"explode(array({', '.join(f'{seed:d}L' for seed in seeds)})) AS seed"
    )
    hashed_df = with_columns(hashed_df, draw="xxhash64(seed, parent_id)")
    hashed_df = with_columns(hashed_df, slice=f"shiftright(draw, {64 - SLICE_BITS})")
    bucket_key = ["seed", "ever_churned", "slice"]
    offsets_df = aggregate(hashed_df, bucket_key, size="count(*)").selectExpr(
        *bucket_key,
        "sum(size) OVER (PARTITION BY seed, ever_churned ORDER BY slice) - size AS earlier",
        "sum(size) OVER (PARTITION BY seed, ever_churned) AS stratum_size",
    )
    return hashed_df.join(F.broadcast(offsets_df), bucket_key).selectExpr(
        "parent_id",
        "seed",
        "ever_churned",
        "earlier + row_number() OVER (PARTITION BY seed, ever_churned, slice ORDER BY draw, parent_id) AS place",
        "stratum_size",
    )


def dataset_assignment_expr(
    holdout_names: Sequence[str], fraction: float = HOLDOUT_FRACTION
) -> str:
    """Return SQL for a shuffled parent's dataset. Each holdout takes ``fraction`` of the remainder, rounded up."""
    cases, cutoff_expr = [], "0"
    for name in holdout_names:
        cutoff_expr = (
            f"({cutoff_expr} + ceil((stratum_size - {cutoff_expr}) * {fraction}BD))"
        )
        cases.append(f"WHEN place <= {cutoff_expr} THEN {literal(name)}")
    return f"CASE {' '.join(cases)} ELSE 'train' END"


def split_by_parent(
    df: DataFrame, holdout_names: Sequence[str], seed: int = 0, stratified: bool = True
) -> DataFrame:
    """Add each parent's ``ever_churned`` and ``dataset`` (a holdout name or 'train'); drop rows with no parent."""
    parents_df = shuffle_parents(df, [seed], stratified)
    assignments_df = parents_df.selectExpr(
        "parent_id",
        "ever_churned",
        f"{dataset_assignment_expr(holdout_names)} AS dataset",
    )
    return lookup_join(df, assignments_df, ["parent_id"], "inner")


def with_splits(df: DataFrame, /, **splits: tuple[int, str]) -> DataFrame:
    """Add several stratified splits at once. Each is a seed and a SQL expression over the shuffled parents."""
    parents_df = shuffle_parents(df, sorted({seed for seed, _ in splits.values()}))
    split_exprs = {
        name: f"max({expr}) FILTER (WHERE seed = {seed})"
        for name, (seed, expr) in splits.items()
    }
    return lookup_join(
        df, aggregate(parents_df, ["parent_id"], **split_exprs), ["parent_id"], "inner"
    )


def with_folds(df: DataFrame, num_folds: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``fold`` per parent, evenly stratified by churn; drop rows with no parent."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return with_splits(df, fold=(seed, f"int(pmod(place - 1, {num_folds:d}))"))


def split_by_time_and_parent(
    df: DataFrame,
    holdout_names: Sequence[str],
    out_of_time: tuple[date, date],
    seed: int = 0,
) -> DataFrame:
    """Assign the ``out_of_time`` months to their own ``dataset``, split earlier rows by parent, and drop later rows."""
    start, end = map(literal, out_of_time)
    parents_df = shuffle_parents(df.where(f"month_start < {start}"), [seed])
    assignments_df = parents_df.selectExpr(
        "parent_id", f"{dataset_assignment_expr(holdout_names)} AS dataset"
    )
    joined_df = lookup_join(
        df.where(f"month_start <= {end} AND parent_id IS NOT NULL"),
        assignments_df,
        ["parent_id"],
    )
    return with_columns(
        joined_df, dataset=f"if(month_start < {start}, dataset, 'out_of_time')"
    )
