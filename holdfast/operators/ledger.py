"""Revenue features of the ledger: extraction, monthly roll-up, change ratios, growth and account totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.columns import (
    AMOUNT_COLUMNS,
    DELTA_COLUMNS,
    HOLDING_KEY,
    HOLDING_MONTH_KEY,
    LEDGER_FLAG_COLUMNS,
)
from holdfast.functions.dates import month_diff
from holdfast.functions.numbers import divide_or_null, divide_or_zero, whole
from holdfast.functions.sql import column_list, literal, literal_list
from holdfast.operators.frames import aggregate, with_columns, lookup_join
from holdfast.settings import EXCLUDED_FAMILIES


def filter_subscriptions(
    ledger_df: DataFrame, excluded_families: Sequence[str] = EXCLUDED_FAMILIES
) -> DataFrame:
    """Keep subscription rows by dropping excluded and null product families."""
    return ledger_df.where(f"product_family NOT IN ({literal_list(excluded_families)})")


def round_amounts(ledger_df: DataFrame) -> DataFrame:
    """Round the revenue amounts, but not the deltas, to whole numbers."""
    return with_columns(ledger_df, **{name: whole(name) for name in AMOUNT_COLUMNS})


def filter_revenue_rows(
    ledger_df: DataFrame, cutoff_date: date | None = None
) -> DataFrame:
    """Round amounts and keep rows with non-zero rounded ARR, optionally only for months before ``cutoff_date``."""
    # Filter on the unrounded column so that the predicate is pushed down to the Parquet scan.
    ledger_df = ledger_df.where("arr >= 0.5D OR arr <= -0.5D")
    if cutoff_date:
        ledger_df = ledger_df.where(f"month_start < {literal(cutoff_date)}")
    return round_amounts(ledger_df)


def roll_up_monthly(
    ledger_df: DataFrame, *extra_keys: str, **extra_aggs: str
) -> DataFrame:
    """Aggregate across billing systems to one row per holding and month."""
    return aggregate(
        ledger_df,
        (*HOLDING_MONTH_KEY, *extra_keys),
        **{name: f"sum({name})" for name in (*AMOUNT_COLUMNS, *DELTA_COLUMNS)},
        **{
            name: f"max({name})"
            for name in (
                *LEDGER_FLAG_COLUMNS,
                "product_lifetime",
                "customer_churn_month",
            )
        },
        product_join_month="min(product_join_month)",
        source_rows="count(*)",
        **extra_aggs,
    )


def with_change_ratios(df: DataFrame) -> DataFrame:
    """Add decrease flags, and revenue changes as fractions of prior-period revenue."""
    return with_columns(
        df,
        ltm_flag_decrease="if(arr_ly > arr, 1, 0)",
        monthly_flag_decrease="if(arr_lm > arr, 1, 0)",
        monthly_delta_arr_pct=divide_or_zero("arr_vs_lm", "arr_lm"),
        ltm_delta_arr_pct=divide_or_zero("arr_vs_ly", "arr_ly"),
        ltm_upsell_downsell_pct=divide_or_zero(
            "ltm_delta_upsell + ltm_delta_downsell", "arr_ly"
        ),
        ltm_upsell_downsell_ma_pct=divide_or_zero(
            "ltm_delta_upsell_ma + ltm_delta_downsell_ma", "arr_ly"
        ),
        ltm_upsell_pct=divide_or_null("ltm_delta_upsell", "arr_ly"),
        ltm_downsell_pct=divide_or_null("ltm_delta_downsell", "arr_ly"),
    )


# After the roll-up a holding has one row per month, so the number of months bounds each window partition.
HOLDING_HISTORY_WINDOW = (
    f"(PARTITION BY {column_list(HOLDING_KEY)} ORDER BY month_start)"
)


def require_one_row_per_month(monthly_df: DataFrame) -> DataFrame:
    """Fail the job on a duplicate holding-month key. The check shares its window sort with ``with_growth``."""
    message = f"concat_ws(' ', 'more than one row for holding and month', {column_list(HOLDING_MONTH_KEY)})"
    flagged_df = with_columns(
        monthly_df,
        _repeated=f"lag(month_start) OVER {HOLDING_HISTORY_WINDOW} <=> month_start",
    )
    return flagged_df.where(f"assert_true(NOT _repeated, {message}) IS NULL").drop(
        "_repeated"
    )


def with_growth(monthly_df: DataFrame) -> DataFrame:
    """Add each holding's tenure and its simple and compound growth since its first month."""
    monthly_df = with_columns(
        monthly_df,
        first_arr=f"first(arr) OVER {HOLDING_HISTORY_WINDOW}",
        first_month=f"first(month_start) OVER {HOLDING_HISTORY_WINDOW}",
    )
    return with_growth_from_first_month(monthly_df)


def get_first_revenue(revenue_df: DataFrame) -> DataFrame:
    """Compute each holding's ``first_arr`` and ``first_month`` using only the key columns and ``arr``."""
    monthly_df = aggregate(revenue_df, HOLDING_MONTH_KEY, arr="sum(arr)")
    return aggregate(
        monthly_df,
        HOLDING_KEY,
        first_arr="min_by(arr, month_start)",
        first_month="min(month_start)",
    )


def with_growth_from_first_month(df: DataFrame) -> DataFrame:
    """Add tenure and growth to rows that already have their holding's ``first_arr`` and ``first_month``."""
    df = with_columns(df, months_since_first=month_diff("first_month", "month_start"))
    df = with_columns(
        df,
        years_since_first="int(months_since_first div 12)",
        first_delta_arr="arr - first_arr",
    )
    cagr_expr = f"pow({divide_or_null('arr', 'first_arr')}, {divide_or_null('1D', 'years_since_first')}) - 1"
    return with_columns(
        df,
        first_annual_delta_arr=divide_or_zero("first_delta_arr", "years_since_first"),
        first_delta_arr_pct=divide_or_zero("first_delta_arr", "first_arr"),
        first_cagr=f"coalesce(nanvl({cagr_expr}, 0D), 0D)",
    )


def with_account_totals(monthly_df: DataFrame) -> DataFrame:
    """Add the total revenue and product count of each holding's account for that month.

    The input is read twice, so it should be materialized.
    """
    account_month_key = ("child_id", "month_start")
    totals_df = aggregate(
        monthly_df,
        account_month_key,
        child_arr="sum(arr)",
        product_count="count(product_group)",
    )
    return lookup_join(
        monthly_df,
        totals_df,
        account_month_key,
        match_nulls=True,
        by_year="month_start",
    )
