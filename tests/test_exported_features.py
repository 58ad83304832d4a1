import numpy as np
import pytest
from holdfast.plans import preparation
from holdfast.sources.csv_files import write_export
from holdfast.sources.tables import read_table, write_table
from tests.rows import make_export_rows, index_by_key, month

KEY_COLUMNS = (
    "line_no",
    "product_family",
    "product_group",
    "parent_id",
    "child_id",
    "month_start",
    "any_churn",
)


def test_infers_types_and_roles_for_undeclared_columns(spark, tables, tmp_path):
    export_rows = make_export_rows(any_churn=[1, 1, 0, 0])
    extended_df = read_table(
        spark, tables(feature_export=export_rows), "feature_export"
    ).selectExpr(
        *KEY_COLUMNS,
        "array('+1e1', NULL, '-2.', '.5')[int(line_no) - 1] AS `seats, paid`",
        "array(1, 0, 0, 0)[int(line_no) - 1] AS trial",
        "array('a', '1', NULL, 'a')[int(line_no) - 1] AS region",
        "date_add(month_start, int(line_no)) AS signed",
        "string(NULL) AS unfilled",
    )
    write_export(extended_df, str(tmp_path / "export"))
    actual = preparation.onboard_new_features(
        spark, tmp_path / "export", tmp_path
    ).collect()
    assert sorted(actual) == [
        ("region_1", "region", "one_hot", 0, 0.5, 0),
        ("region_a", "region", "one_hot", 0, 0.5, 0.5),
        ("seats, paid", "seats, paid", "numeric", 1, 5.25, -0.75),
        ("trial", "trial", "label_encode", 0, 0.5, 0),
        ("unfilled", "unfilled", "numeric", 0, None, None),
    ]
    drop_reasons = dict(read_table(spark, tmp_path, "dropped_columns").collect())
    assert drop_reasons == {"product_family": "text without codes", "signed": "unused"}


def test_new_table_column_becomes_feature(spark, tables, tmp_path):
    export_df = read_table(
        spark,
        tables(feature_export=make_export_rows(arr=[1.0, None, 3.0])),
        "feature_export",
    )
    write_table(
        export_df.selectExpr("*", "2 * arr AS seats"), tmp_path, "feature_export"
    )
    prepared = index_by_key(
        preparation.prepare_model_inputs(spark, tmp_path), "feature", "line_no"
    )
    assert [prepared["seats", line_no].feature_value for line_no in (1, 2, 3)] == [
        2,
        4,
        6,
    ]
