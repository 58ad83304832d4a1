import math
from collections import Counter

import pandas as pd
import pytest

from holdfast.columns import HOLDING_KEY, HOLDING_MONTH_KEY, LABEL_COLUMNS
from holdfast.operators.splits import split_by_parent
from holdfast.plans import preparation, preparation_sql
from holdfast.settings import (
    EXCLUDED_COLUMNS,
    ENCODING_EXCLUDED_COLUMNS,
    ORDINAL_ENCODINGS,
)
from holdfast.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.rows import (
    assert_stratified_split,
    make_export_rows,
    export_lines,
    to_pandas,
    index_by_key,
    month,
)


def column(df, col_name: str) -> list:
    return [row[col_name] for _, row in sorted(index_by_key(df, "line_no").items())]


def test_role_inference_counts_null_as_distinct_value(spark, tables):
    export_rows = make_export_rows(
        ltm_flag_upsell=[0, 1, 1],
        ltm_flag_downsell=[0, 1, None],
        industry=["a", "b", "b"],
        account_manager=["a", "b", "c"],
        sector=["a", "A", None],
        contract_type=["a", "a", "a"],
    )
    roles = index_by_key(
        preparation.infer_column_roles(spark, tables(feature_export=export_rows)),
        "column_name",
    )
    assert [roles[name].role for name in list(export_rows[0])[-6:]] == [
        "label_encode",
        "numeric",
        "label_encode",
        "unused",
        "one_hot",
        "label_encode",
    ]


def test_duplicate_rows_are_dropped_with_warning(spark, tables, caplog):
    export_rows = make_export_rows(
        parent_id=["P", "P", None, None, None],
        l12m_credit_notes=[None, 2.0, 3.0, 4.0, 5.0],
    )
    rows = index_by_key(
        preparation.dedupe_feature_rows(spark, tables(feature_export=export_rows)),
        "line_no",
    )
    assert {
        line_no: (row.row_id, row.l12m_credit_notes, row.dropped_rows)
        for line_no, row in rows.items()
    } == {
        1: ("Payroll//Core//P//C1//2019-10-01//", None, 1),
        3: (None, 3.0, 2),
    }
    assert "dropped 3 rows" in caplog.text


def test_one_hot_encoding_distinguishes_case_whitespace_and_unicode_form(spark, tables):
    sectors = [
        "Trade",
        "trade",
        "Trade ",
        "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "Cafe\N{COMBINING ACUTE ACCENT}",
    ]
    data_dir = tables(
        feature_export=make_export_rows(sector=[*sectors, "it's `x`.y", "", None])
    )
    encoded_df = preparation.one_hot_categories(spark, data_dir)
    assert_matches_sql(encoded_df, preparation_sql.ONE_HOT_CATEGORIES, data_dir)
    assert column(encoded_df, "indicators")[-1] == [1, 0, 0, 0, 0, 0, 0, 0]


def test_imputes_nulls_with_median_or_smallest_mode(spark, tables):
    export_rows = make_export_rows(
        arr=[1.0, 2.0, 7.0, 100.0, None],
        ltm_flag_upsell=[1, 0, 1, 0, None],
        sector=["a", "", "a", "", None],
    )
    row = index_by_key(
        preparation.impute_missing_values(spark, tables(feature_export=export_rows)),
        "line_no",
    )[5]
    assert (row.arr, row.ltm_flag_upsell, row.sector, row.licences, row.nps_class) == (
        4.5,
        0,
        "",
        None,
        None,
    )


def test_clip_and_winsorize(spark, tables):
    values = [*map(float, range(1, 11)), None]
    export_rows = make_export_rows(
        l3m_tickets_green=values,
        first_delta_arr_pct=values,
        discount_pct=[1.4, -0.2, *[None] * 9],
        l3m_delta_usage_pct=[-250.0, 250.0, *[None] * 9],
        ltm_upsell_downsell_pct=[-3.0, 3.0, *[None] * 9],
    )
    clipped_df = preparation.clip_and_winsorize(
        spark, tables(feature_export=export_rows)
    )
    assert column(clipped_df, "l3m_tickets_green") == [
        2,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        None,
    ]
    assert column(clipped_df, "first_delta_arr_pct") == values
    assert column(clipped_df, "discount_pct")[:3] == [1, -0.2, None]
    assert column(clipped_df, "l3m_delta_usage_pct")[:3] == [-100, 250, None]
    assert column(clipped_df, "ltm_upsell_downsell_pct")[:3] == [0, 3, None]


@pytest.mark.parametrize("present", [0, 1, 2, 4, 5, 7, 20])
def test_winsorization_bounds_account_for_imputed_values(spark, tables, present):
    training_rows = [
        {"l3m_tickets_green": 2.0**n, "discount_pct": n / 2} if n < present else {}
        for n in range(20)
    ]
    latest_rows = [
        {"month_start": month("2020-10"), "l3m_tickets_green": value}
        for value in (-5.0, None, 1e9)
    ]
    data_dir = tables(feature_export=export_lines(*training_rows, *latest_rows))
    prepared_df = preparation.apply_training_preparation(spark, data_dir)
    assert_matches_sql(
        prepared_df, preparation_sql.APPLY_TRAINING_PREPARATION, data_dir
    )


def test_type_screening_casts_or_drops_columns(spark, tables, tmp_path):
    export_rows = make_export_rows(
        employee_count=[" 12 ", "-3.0"],
        turnover=["1.50", "2"],
        sector=["1,200", "7"],
        industry=["", "7"],
        nps_class=["01", "1.0"],
        arr=[-0.5, 0.5],
        licences=[1e30, 2.0],
    )
    data_dir = tables(feature_export=export_rows)
    assert_matches_sql(
        preparation.screen_column_types(spark, data_dir, tmp_path),
        preparation_sql.SCREEN_COLUMN_TYPES,
        data_dir,
    )
    saved_df = read_table(spark, tmp_path, "numeric_matrix")
    dtypes = [dict(saved_df.dtypes).get(name) for name in list(export_rows[0])[-7:]]
    assert dtypes == ["bigint", "double", None, None, None, "double", "double"]
    assert column(saved_df, "employee_count") == [12, -3]


def test_group_split_depends_only_on_parent_ids_and_seed(spark, small):
    def collect_assignments(df) -> dict:
        return {
            row.parent_id: row.dataset
            for row in index_by_key(
                df.select("parent_id", "dataset").distinct(), "parent_id"
            ).values()
        }

    baseline = collect_assignments(preparation.customer_group_split(spark, small))
    assert Counter(baseline.values())["test"] == math.ceil(len(baseline) / 5)
    distinct_parents_df = (
        read_table(spark, small, "feature_export")
        .select("parent_id")
        .distinct()
        .repartition(5)
    )
    assert (
        collect_assignments(
            split_by_parent(distinct_parents_df, ["test"], stratified=False)
        )
        == baseline
    )
    reseeded = collect_assignments(
        preparation.customer_group_split(spark, small, seed=1)
    )
    assert (
        sum(
            baseline[parent_id] == reseeded[parent_id] == "test"
            for parent_id in baseline
        )
        < len(baseline) / 10
    )


@pytest.mark.parametrize(("churned", "others"), [(0, 1), (1, 15), (6, 35)])
def test_nested_split_holds_out_20_percent_per_stratum(spark, tables, churned, others):
    ids = [f"Q{i}" for i in range(churned + others)]
    export_rows = make_export_rows(
        parent_id=[*ids, *ids[:churned], None],
        any_churn=[0] * len(ids) + [1] * (churned + 1),
    )
    split_pdf = to_pandas(
        preparation.stratified_nested_split(spark, tables(feature_export=export_rows))
    )
    assert (
        len(split_pdf) == len(export_rows) - 1
        and split_pdf.ever_churned.sum() == 2 * churned
    )
    assert_stratified_split(
        split_pdf.rename(columns={"ever_churned": "any_churn"}), "test", "validation"
    )


def prepare_with_pandas(export_pdf: pd.DataFrame) -> pd.DataFrame:
    valid_pdf = export_pdf[export_pdf.month_start >= month("2019-04")].dropna(
        subset=list(HOLDING_KEY)
    )
    valid_pdf = (
        valid_pdf.sort_values("line_no")
        .drop_duplicates(list(HOLDING_MONTH_KEY))
        .set_index("line_no")
    )
    features = {}
    for name in valid_pdf.columns.drop(
        [
            *HOLDING_MONTH_KEY[1:],
            *LABEL_COLUMNS,
            *EXCLUDED_COLUMNS,
            *ENCODING_EXCLUDED_COLUMNS,
            "first_month",
        ]
    ):
        values = (
            valid_pdf[name].map(ORDINAL_ENCODINGS[name])
            if name in ORDINAL_ENCODINGS
            else valid_pdf[name]
        )
        cardinality = valid_pdf[name].nunique(dropna=False)
        if values.dtype != object:
            is_categorical = name in ORDINAL_ENCODINGS or cardinality == 2
            features[name] = values.fillna(
                values.mode().min() if is_categorical else values.dropna().median()
            )
        elif cardinality > 2:
            features.update(
                {
                    f"{name}_{value}": values == value
                    for value in values.dropna().unique()
                }
            )
    wide_pdf = pd.DataFrame(features).astype(float)
    return wide_pdf.loc[
        valid_pdf.month_start <= month("2020-06"), wide_pdf.nunique() != 1
    ]


def test_prepared_inputs_match_pandas_reference(spark, small, tmp_path, caplog):
    long_pdf = to_pandas(preparation.prepare_model_inputs(spark, small, tmp_path))
    expected = prepare_with_pandas(pd.read_parquet(f"{small}/feature_export.parquet"))
    wide_pdf = long_pdf.pivot(
        index="line_no", columns="feature", values="feature_value"
    )
    pd.testing.assert_frame_equal(
        wide_pdf, expected, check_like=True, check_names=False
    )

    split_pdf = long_pdf.drop_duplicates("line_no")
    assert (
        (split_pdf.dataset == "out_of_time")
        == (split_pdf.month_start >= month("2020-02"))
    ).all()
    assert_stratified_split(split_pdf[split_pdf.dataset != "out_of_time"], "test")

    assert "repeat a holding and month" in caplog.text
    drop_reasons = dict(read_table(spark, tmp_path, "dropped_columns").collect())
    assert (
        drop_reasons["monthly_delta_churn"],
        drop_reasons["first_arr"],
        drop_reasons["industry"],
    ) == ("constant", "excluded", "unused")
    feature_columns = dict(read_table(spark, tmp_path, "features").collect())
    for dataset, row_count in split_pdf.dataset.value_counts().items():
        saved_pdf = pd.read_parquet(
            tmp_path / "prepared.parquet" / f"dataset={dataset}"
        )
        assert len(saved_pdf) == row_count and {
            "row_id",
            *HOLDING_MONTH_KEY,
            "any_churn",
            *feature_columns.values(),
        } <= set(saved_pdf)
    assert (
        feature_columns["sector_Services"].lower()
        != feature_columns["sector_services"].lower()
    )


def test_newest_only_holds_out_latest_month(spark, tables):
    export_rows = make_export_rows(
        month_start=list(map(month, ["2019-03", "2020-03", "2020-09", "2020-10"]))
    )
    rows = preparation.prepare_model_inputs(
        spark, tables(feature_export=export_rows), newest_only=True
    ).collect()
    assert {(row.line_no, row.dataset == "out_of_time") for row in rows} == {
        (2, False),
        (3, False),
        (4, True),
    }
