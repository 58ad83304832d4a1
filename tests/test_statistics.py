from datetime import date

import numpy as np
import pandas as pd
import pytest
from holdfast.operators.frames import create_small_df
from holdfast.operators.profiling import find_binary_columns
from holdfast.plans import statistics, statistics_sql
from holdfast.sources.tables import list_tables
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import index_by_key


def numbers(spark, **columns):
    records = (
        pd.DataFrame(columns, dtype=float).replace({np.nan: None}).to_dict("records")
    )
    return create_small_df(
        spark, records, ", ".join(f"{name} double" for name in columns)
    )


def assert_p_value(
    actual: float | None, expected: float | None, zero_threshold: float = 1e-300
) -> None:
    assert actual == (
        None
        if expected is None
        else pytest.approx(expected * (expected >= zero_threshold), rel=1e-6, abs=0)
    )


def test_feature_report_preserves_previous_versions(spark, small, tmp_path):
    (tmp_path / "200101 feature tests v9").mkdir()
    report_df = statistics.feature_test_report(
        spark, small, tmp_path, as_of=date(2021, 9, 2)
    )
    assert_matches_sql(
        report_df.drop("p_value", "significant"),
        statistics_sql.FEATURE_TEST_STATISTICS,
        small,
    )
    assert all(
        row.significant == (row.p_value is not None and row.p_value <= 0.01)
        for row in report_df.collect()
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "200101 feature tests v9",
        "210902 feature tests v10",
    ]
    saved_tables = list_tables(spark, str(tmp_path / "210902 feature tests v10"))
    assert saved_tables == ["all_tests", "cross_correlations", "significant_features"]


def test_retained_features_are_not_highly_correlated(spark, small):
    pruning_results = index_by_key(
        statistics.prune_correlated_features(spark, small), "feature"
    )
    pairs = run_sql(statistics_sql.CROSS_CORRELATION_TABLE, small).to_pylist()
    correlated_pairs = {
        (pair["feature_a"], pair["feature_b"]) for pair in pairs if pair["is_high"]
    }
    retained = sorted(
        (row for row in pruning_results.values() if row.status == "kept"),
        key=lambda row: row.walk_order,
    )
    assert len(pruning_results) == 39 and retained
    for name, row in pruning_results.items():
        correlated = [
            other for other in retained if (name, other.feature) in correlated_pairs
        ]
        assert row.retained_by == (correlated[-1].feature if correlated else None)
        if row.status != "weak":
            assert (row.status == "kept") == (not correlated)
            assert not correlated or correlated[0].walk_order < row.walk_order


def test_find_binary_columns(spark):
    df = numbers(
        spark,
        flag=[0, 1, None],
        other=[2, 5, 5],
        three=[0, 0.5, 1],
        constant=1,
        empty=None,
    )
    assert find_binary_columns(df, df.columns) == {"flag": 0, "other": 2}
