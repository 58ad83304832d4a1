import pytest
from pyspark.errors import PySparkException
from holdfast.operators.ledger import require_one_row_per_month
from holdfast.sources.tables import read_table
from tests.rows import BASE_TIMESTAMP, make_ledger_row, make_loss_row, month, months


def make_profile_row(load_id: int, year_month: str, **overrides) -> dict:
    defaults = {
        "parent_id": "P1",
        "parent_division": "HCM",
        "loaded_at": BASE_TIMESTAMP,
    }
    return {
        "load_id": load_id,
        "month_start": month(year_month),
        **defaults,
        **overrides,
    }


def where(rows_by_month: dict, col_name: str) -> list[str]:
    return sorted(
        f"{month_start:%Y-%m}"
        for month_start, row in rows_by_month.items()
        if row[col_name]
    )


@pytest.fixture
def awkward(tables) -> str:
    ledger_rows = [
        *(
            make_ledger_row(year_month, arr=99.5, arr_lm=0.4, arr_vs_lm=7.0, arr_ly=0.0)
            for year_month in months("2020-10", "2021-08")
        ),
        make_ledger_row("2021-01", arr=0.49),
        make_ledger_row("2021-01", arr=None, arr_ly=-2.5, ltm_delta_upsell=1.0),
        make_ledger_row("2021-02", arr=-0.5, source_system="b", arr_lm=10.0),
        make_ledger_row("2021-02", product_family="Time", parent_id="P2"),
        make_ledger_row("2021-02", product_family="Domestic Bureau"),
        make_ledger_row("2021-02", product_group="Temp", product_division="Staffing"),
        make_loss_row("2021-03", product_group="Temp", product_division="Staffing"),
        *(
            make_ledger_row("2021-02", **{name: None})
            for name in ("product_family", "product_group", "parent_id")
        ),
        make_loss_row("2021-05", "monthly_flag_downgrade"),
    ]
    profile_rows = [
        make_profile_row(1, "2021-02", parent_division="Schools", discount_pct=0.1),
        make_profile_row(3, "2021-02", discount_pct=0.3),
        make_profile_row(
            2, "2021-02", l12m_interactions=5.0, prev_l12m_interactions=7.0
        ),
        make_profile_row(4, "2021-02", parent_id=None, discount_pct=0.4),
    ]
    return tables(revenue_ledger=ledger_rows, customer_profile=profile_rows)


def test_duplicate_holding_month_raises(spark, tables):
    duplicates_df = read_table(
        spark, tables(revenue_ledger=[make_ledger_row("2020-01")] * 2), "revenue_ledger"
    )
    with pytest.raises(
        PySparkException,
        match="more than one row for holding and month Payroll Core P1 C1 2020-01-01",
    ):
        require_one_row_per_month(duplicates_df).select("arr").collect()
