from datetime import date, timedelta
from holdfast.plans import reporting, reporting_sql
from holdfast.sources.tables import list_tables, read_table, write_table
from tests.comparison import assert_matches_sql
from tests.rows import (
    BASE_TIMESTAMP,
    make_export_rows,
    make_holding,
    index_by_key,
    month,
    read_report,
)


def test_segment_boundaries(spark, tables, tmp_path):
    export_rows = make_export_rows(
        child_arr=[0.0, 4999.0, 5000.0, 999_999.0, 1e6, -1.0, None],
        l12m_interactions=[0.0, 1.0, 100.0, None, 1.0, 1.0, 1.0],
        any_churn=[1, 0, 0, 0, 0, 0, 0],
    )
    segments = index_by_key(
        reporting.churn_cross_cuts(spark, tables(feature_export=export_rows), tmp_path),
        "arr_limit",
        "interactions_band",
    )
    assert len(segments) == 42 and segments[15_000, "<10"][2:] == (0, 0, None, None)
    assert {key: row.row_count for key, row in segments.items() if row.row_count} == {
        (5_000, "<5"): 1,
        (5_000, "=1"): 1,
        (5_000, "all"): 2,
        (10_000, "all"): 1,
        (1_000_000, "all"): 1,
    }
    grid = read_report(tmp_path / "churn_rate_grid").set_index("interactions_band")
    assert grid.shape == (7, 6) and grid.loc["all", "5000"] == 0.5


def make_score_row(
    year_month: str, probability: float | None, day_offset: int = 0
) -> dict:
    return make_holding(
        row_id=year_month,
        month_start=month(year_month),
        arr=-10.0,
        churn_probability=probability,
        scored_at=BASE_TIMESTAMP + timedelta(day_offset),
    )


def test_renewals_use_latest_valid_score_and_primary_contact(spark, tables):
    renewal = make_holding(
        renewal_id=1, renewal_date=date(2021, 8, 15), renewal_value=100.0
    )
    data_dir = tables(
        hcm_renewals=[
            renewal,
            renewal,
            renewal | {"auto_renew": True},
            renewal | {"renewal_id": 2, "parent_id": None},
            renewal | {"renewal_id": 3, "renewal_date": date(2021, 8, 14)},
        ],
        hcm_scores=[
            make_score_row("2021-01", 0.9, 5),
            make_score_row("2021-02", 0.1),
            make_score_row("2021-02", 0.25, 1),
            make_score_row("2021-03", None),
        ],
        hcm_contacts=[
            {"contact_id": contact_id, "parent_id": parent_id, "is_primary": is_primary}
            for contact_id, parent_id, is_primary in (
                (1, "P1", None),
                (7, "P1", True),
                (7, "P1", True),
                (9, "P1", True),
                (2, None, True),
            )
        ],
    )
    rows = sorted(
        (row[0], *row[4:])
        for row in reporting.renewals_at_risk(spark, data_dir).collect()
    )
    assert rows == [
        *[(1, month("2021-02"), 0.25, 25, 3, 7)] * 2,
        (2, None, None, None, 0, None),
    ]


def test_null_score_on_rerun_invalidates_previous_score(spark, tables):
    profile = {
        "parent_id": "P1",
        "month_start": month("2021-02"),
        "loaded_at": BASE_TIMESTAMP,
    }
    data_dir = tables(
        hcm_scores=[
            make_score_row("2021-01", 0.9),
            make_score_row("2021-01", None, 1),
            make_score_row("2021-02", 0.5),
        ],
        customer_profile=[
            profile | {"load_id": 1},
            profile | {"load_id": 2, "account_manager": "Later"},
        ],
    )
    rows = reporting.revenue_at_risk_by_manager(spark, data_dir).collect()
    assert list(map(tuple, rows)) == [
        (month("2021-02"), "Unassigned", 1, 1, -10, -5, 0.5)
    ]


def test_consolidation_is_idempotent_and_preserves_all_columns(spark, tiny, tmp_path):
    reporting.consolidate_division_results(spark, tiny, tmp_path)
    assert_matches_sql(
        reporting.consolidate_division_results(spark, tiny, tmp_path),
        reporting_sql.CONSOLIDATED_RESULTS,
        tiny,
    )
    source_columns = {
        *read_table(spark, tiny, "hcm_scores").columns,
        *read_table(spark, tiny, "accountancy_scores").columns,
    }
    assert set(read_table(spark, tmp_path, "scores").columns) == source_columns | {
        "division"
    }


def test_results_and_divisions_are_configurable(spark, tiny, tmp_path):
    result_df = reporting.consolidate_division_results(
        spark, tiny, tmp_path, results=["contacts"], divisions={"People": "hcm"}
    )
    assert {row[:2] for row in result_df.collect()} == {("contacts", "People")}
    assert list_tables(spark, str(tmp_path)) == ["contacts"]
