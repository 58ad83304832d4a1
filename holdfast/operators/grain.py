"""Checks that tables have the grain that the joins assume, and that they cover the same customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.columns import HOLDING_MONTH_KEY, PARENT_MONTH_KEY
from holdfast.functions.sql import all_not_null, quoted
from holdfast.operators.frames import aggregate, lookup_join, repeat


def summarize_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of key uniqueness. Null is treated as a key value."""
    return aggregate(
        aggregate(df, keys, size="count(*)"),
        [],
        row_count="coalesce(sum(size), 0)",
        key_count="count(*)",
        repeated_keys="count_if(size > 1)",
        surplus_rows="coalesce(sum(size - 1), 0)",
        max_rows_per_key="coalesce(max(size), 0)",
        null_key_rows=f"coalesce(sum(if({all_not_null(keys)}, 0, size)), 0)",
    )


def find_duplicate_key_rows(ledger_df: DataFrame) -> DataFrame:
    """Return the ledger rows whose holding-month key occurs more than once.

    ``key_rows`` and ``key_systems`` count the key's rows and billing systems, and ``copies`` counts the rows
    that are identical in every column. Full rows are compared only for duplicate keys.
    """
    counts_df = aggregate(
        ledger_df,
        HOLDING_MONTH_KEY,
        key_rows="count(*)",
        key_systems="count(DISTINCT source_system)",
    )
    duplicates_df = lookup_join(
        ledger_df,
        counts_df.where("key_rows > 1"),
        HOLDING_MONTH_KEY,
        "inner",
        match_nulls=True,
    )
    return repeat(
        aggregate(duplicates_df, map(quoted, duplicates_df.columns), copies="count(*)"),
        "copies",
    )


def compute_parent_coverage(ledger_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Count each parent's rows in both tables, and its ledger-only, profile-only and shared months."""
    tagged_df = ledger_df.selectExpr(
        *PARENT_MONTH_KEY, "true AS in_ledger"
    ).unionByName(profile_df.selectExpr(*PARENT_MONTH_KEY, "false AS in_ledger"))
    monthly_counts_df = aggregate(
        tagged_df.where("parent_id IS NOT NULL"),
        PARENT_MONTH_KEY,
        ledger="count_if(in_ledger)",
        profile="count_if(NOT in_ledger)",
    )
    return aggregate(
        monthly_counts_df,
        ["parent_id"],
        found_in="CASE WHEN sum(profile) = 0 THEN 'ledger' WHEN sum(ledger) = 0 THEN 'profile' ELSE 'both' END",
        ledger_rows="sum(ledger)",
        profile_rows="sum(profile)",
        ledger_only_months="count_if(profile = 0)",
        profile_only_months="count_if(ledger = 0)",
        shared_months="count_if(ledger > 0 AND profile > 0)",
    )
