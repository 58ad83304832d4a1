"""Data quality and profiling jobs that run on the source tables before downstream processing."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import HOLDING_MONTH_KEY, PARENT_MONTH_KEY
from holdfast.functions.dates import format_year_month
from holdfast.functions.sql import literal
from holdfast.operators.frames import aggregate, select_columns
from holdfast.operators.grain import (
    summarize_grain,
    compute_parent_coverage,
    find_duplicate_key_rows,
)
from holdfast.operators.profiling import (
    MAX_SKETCHING_TASKS,
    build_column_sketches,
    distinct_sketch_expr,
    merged_estimate_expr,
    profile_columns,
    with_overall_period,
)
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import write_csv
from holdfast.sources.storage import checkpoint, resolve_output_folder
from holdfast.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE_KEYS = {
    "revenue_ledger": HOLDING_MONTH_KEY,
    "customer_profile": PARENT_MONTH_KEY,
    "feature_export": HOLDING_MONTH_KEY,
}

# Tables above this row count are too large to inspect directly, so a preview is saved with the profile.
LARGE_TABLE_ROWS = 10_000
PROFILE_PREVIEW_ROWS = 100


def source_grain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and null keys in each source table, and log a warning for tables with duplicates."""
    summaries = (
        summarize_grain(read_table(spark, data_dir, table), key_columns).selectExpr(
            f"{literal(table)} AS table_name", "*"
        )
        for table, key_columns in SOURCE_KEYS.items()
    )
    checks_df = checkpoint(reduce(DataFrame.unionByName, summaries))
    for row in checks_df.where("surplus_rows > 0").collect():
        log.warning("%s has %d more rows than keys", row.table_name, row.surplus_rows)
    return checks_df


def ledger_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows with a duplicate holding-month key, with counts of source systems and exact duplicates."""
    duplicates_df = find_duplicate_key_rows(
        read_table(spark, data_dir, "revenue_ledger")
    )
    return select_columns(
        duplicates_df,
        *HOLDING_MONTH_KEY,
        "source_system",
        "arr",
        "extracted_at",
        "key_rows",
        "key_systems",
        "copies",
    )


def parent_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the customer profile to find parents and parent-months missing from either."""
    return compute_parent_coverage(
        read_table(spark, data_dir, "revenue_ledger"),
        read_table(spark, data_dir, "customer_profile"),
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "revenue_ledger",
) -> DataFrame:
    """Compute exact statistics for every column. Writes ``TABLE_profile`` and, for large tables, ``TABLE_preview``."""
    output_folder = resolve_output_folder(spark, output_dir)
    df = read_table(spark, data_dir, table)

    def save_profile() -> DataFrame:
        profile_df = checkpoint(profile_columns(df))
        write_csv(profile_df, output_folder, f"{table}_profile")
        return profile_df

    def save_preview() -> None:
        if df.count() > LARGE_TABLE_ROWS:
            write_csv(df.limit(PROFILE_PREVIEW_ROWS), output_folder, f"{table}_preview")

    return run_concurrently(spark, save_profile, save_preview)[0]


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each ledger column, per year and overall, shuffling only sketches."""
    sketches_df = build_column_sketches(
        read_table(spark, data_dir, "revenue_ledger"), "year(month_start)"
    )
    return aggregate(
        with_overall_period(sketches_df, "lpad(string(part), 4, '0')"),
        ["column_name", "period"],
        filled_count="sum(filled)",
        distinct_estimate=merged_estimate_expr("sketch"),
    )


def approx_customer_churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paying and lost customer counts per product family, by month and overall, to check churn stability."""
    ledger_df = read_table(spark, data_dir, "revenue_ledger")
    monthly_sketches_df = aggregate(
        ledger_df.where(
            "parent_id IS NOT NULL AND product_family IS NOT NULL"
        ).coalesce(MAX_SKETCHING_TASKS),
        ["product_family", "month_start"],
        row_count="count(*)",
        paying=distinct_sketch_expr("parent_id", "abs(arr) >= 0.5D"),
        lost=distinct_sketch_expr(
            "parent_id", "monthly_flag_churn = 1 OR monthly_flag_downgrade = 1"
        ),
    )
    return aggregate(
        with_overall_period(monthly_sketches_df, format_year_month("month_start")),
        ["product_family", "period"],
        row_count="sum(row_count)",
        paying_parents=merged_estimate_expr("paying"),
        lost_parents=merged_estimate_expr("lost"),
    )
