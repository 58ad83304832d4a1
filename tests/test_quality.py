from datetime import UTC, date, datetime

import pandas as pd

from holdfast.plans import quality, quality_sql
from tests.comparison import assert_matches_sql
from tests.rows import export_lines, index_by_key, make_ledger_row, read_report


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return (
        estimate == exact
        if exact <= 2
        else estimate >= 3 and abs(estimate - exact) <= max(2, 0.05 * exact)
    )


def test_grain_checks_warn_only_for_tables_with_duplicate_keys(spark, tables, caplog):
    ledger_rows = [make_ledger_row("2020-01", parent_id=None)] * 3
    data_dir = tables(
        revenue_ledger=ledger_rows, customer_profile=[], feature_export=export_lines({})
    )
    assert_matches_sql(
        quality.source_grain_checks(spark, data_dir),
        quality_sql.SOURCE_GRAIN_CHECKS,
        data_dir,
    )
    assert caplog.messages == ["revenue_ledger has 2 more rows than keys"]


def test_exact_duplicates_must_match_on_all_columns(spark, tables):
    ledger_rows = [
        *[make_ledger_row("2020-01", parent_id=None, arr_lm=1.0)] * 2,
        make_ledger_row("2020-01", parent_id=None, arr_ly=1.0),
        make_ledger_row("2020-01", parent_id=None, source_system="b"),
        make_ledger_row("2020-01"),
    ]
    rows = quality.ledger_duplicate_rows(
        spark, tables(revenue_ledger=ledger_rows)
    ).collect()
    assert (
        sorted((row.key_rows, row.key_systems, row.copies) for row in rows)
        == [(4, 2, 1)] * 2 + [(4, 2, 2)] * 2
    )


def test_profile_handles_sentinel_dates_and_empty_columns(spark, tables, tmp_path):
    sentinel_dates = {
        "product_join_month": date(1900, 1, 1),
        "extracted_at": datetime(1900, 1, 1, 23, tzinfo=UTC),
    }
    ledger_rows = [
        make_ledger_row("2020-01", child_name="", arr=-0.0, **sentinel_dates),
        make_ledger_row("2020-02", arr=0.0, product_lifetime=3),
    ]
    data_dir = tables(revenue_ledger=ledger_rows)
    assert_matches_sql(
        quality.column_profile(spark, data_dir, tmp_path),
        quality_sql.COLUMN_PROFILE,
        data_dir,
    )
    assert [path.name for path in tmp_path.iterdir()] == ["revenue_ledger_profile"]


def test_profile_writes_preview_for_large_table(spark, small, tmp_path):
    quality.column_profile(spark, small, tmp_path)
    assert len(read_report(tmp_path / "revenue_ledger_preview")) == 100
    assert len(read_report(tmp_path / "revenue_ledger_profile")) == 33


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    ledger_rows = [
        make_ledger_row(
            f"{2019 + n % 2}-01", child_id=f"C{n}", child_name=["", " ", None][n % 3]
        )
        for n in range(90_000)
    ]
    data_dir = tables(revenue_ledger=ledger_rows)
    source_pdf = pd.read_parquet(f"{data_dir}/revenue_ledger.parquet")
    rows = index_by_key(
        quality.approx_distinct_profile(spark, data_dir), "column_name", "period"
    )
    periods = {"all": source_pdf, "2019": source_pdf[0::2], "2020": source_pdf[1::2]}
    assert len(rows) == len(periods) * len(source_pdf.columns)
    for (name, period), row in rows.items():
        assert row.filled_count == periods[period][name].count()
        assert is_within_tolerance(
            row.distinct_estimate, periods[period][name].nunique()
        )


def test_approx_customer_counts_are_within_tolerance(spark, small):
    source_pdf = pd.read_parquet(f"{small}/revenue_ledger.parquet").dropna(
        subset=["parent_id", "product_family"]
    )
    source_pdf = pd.concat(
        [
            source_pdf.assign(period="all"),
            source_pdf.assign(period=source_pdf.month_start.astype(str).str[:7]),
        ]
    )
    rows = index_by_key(
        quality.approx_customer_churn_counts(spark, small), "product_family", "period"
    )
    groups = source_pdf.groupby(["product_family", "period"])
    assert len(rows) == len(groups)
    for key, group in groups:
        loss_mask = (group.monthly_flag_churn == 1) | (
            group.monthly_flag_downgrade == 1
        )
        assert rows[key].row_count == len(group)
        assert is_within_tolerance(
            rows[key].paying_parents, group.parent_id[group.arr.abs() >= 0.5].nunique()
        )
        assert is_within_tolerance(
            rows[key].lost_parents, group.parent_id[loss_mask].nunique()
        )
