from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from holdfast.columns import LIVE_FEATURES
from holdfast.models.scoring import (
    ChurnModel,
    load_ensemble,
    load_model,
    save_model,
    score,
)
from holdfast.operators.cleaning import FeatureTreatment, apply_treatments
from holdfast.sources.tables import read_table, write_table
from tests.comparison import assert_same_rows
from tests.plain_model import (
    calibrated,
    leaf,
    margin,
    compute_shapley_values,
    sigmoid,
    split,
)
from tests.rows import month, records


def select_live_features(row) -> dict:
    return {name: row.get(name) for name in LIVE_FEATURES}


def assert_exact_shapley_values(
    actual: dict, trees: list[dict], export_rows: list[dict]
) -> None:
    for export_row in export_rows:
        row = actual[export_row["line_no"]]
        assert (row.margin, row.base_log_odds) == pytest.approx(
            (margin(trees, select_live_features(export_row)), margin(trees, {}))
        )
        assert {name: row[f"shap_{name}"] for name in LIVE_FEATURES} == pytest.approx(
            compute_shapley_values(trees, select_live_features(export_row))
        )


def test_load_ensemble_rejects_tree_with_cycle(spark, tables):
    data_dir = tables(
        model_trees=[{"tree_id": 7, "nodes": [split("arr", 0.0, 0, 1, 2.0), leaf(0.0)]}]
    )
    with pytest.raises(ValueError, match="tree 7"):
        load_ensemble(spark, data_dir)


def test_model_round_trip_preserves_scores(spark, tiny, tmp_path):
    export_df = read_table(spark, tiny, "feature_export")
    model = load_model(spark, tiny)
    save_model(spark, model, tmp_path)
    assert_same_rows(
        score(export_df, load_model(spark, tmp_path), LIVE_FEATURES),
        score(export_df, model, LIVE_FEATURES),
    )


def test_trees_are_evaluated_once_without_shuffle(spark, tiny, capsys):
    score(
        read_table(spark, tiny, "feature_export"),
        ChurnModel(load_ensemble(spark, tiny)),
        LIVE_FEATURES,
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("evaluate(") == 1
        and "Exchange" not in plan
    )


def compute_reference_explanation(
    data_dir: str, row: dict
) -> tuple[float, float, float, pd.Series]:
    trees = records(data_dir, "model_trees")
    raw_probability = sigmoid(margin(trees, row))
    shap_values = pd.Series(compute_shapley_values(trees, row))
    return (
        raw_probability,
        calibrated(records(data_dir, "calibration_points"), raw_probability),
        sigmoid(margin(trees, {})),
        shap_values / shap_values.sum(),
    )


def test_treatment_imputes_then_clips_then_winsorizes(spark):
    df = spark.sql("SELECT explode(array(NULL, -5D, 0.5D, 9D)) AS discount_pct")
    cases = {
        (): [None, -5, 0.5, 1],
        (4.0, None, 2.0): [1, -5, 0.5, 1],
        (None, 0.0, None): [None, 0, 0.5, 1],
        (0.1, 3.0, 2.0): [2, 2, 2, 2],
    }
    for params, expected in cases.items():
        assert [
            value
            for (value,) in apply_treatments(
                df, [FeatureTreatment("discount_pct", *params)]
            ).collect()
        ] == expected


def test_failed_save_leaves_previous_model_intact(spark, tiny, tmp_path, monkeypatch):
    old_model = load_model(spark, tiny)
    new_model = ChurnModel(
        replace(old_model.ensemble, trees=old_model.ensemble.trees[:1])
    )
    save_model(spark, old_model, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            "holdfast.models.scoring.curve_table",
            lambda *_: spark.sql("SELECT double(raise_error('stop'))"),
        )
        save_model(spark, new_model, tmp_path)
    assert (
        load_model(spark, tmp_path).fingerprint()
        == old_model.fingerprint()
        != new_model.fingerprint()
    )
    save_model(spark, new_model, tmp_path)
    assert len(load_model(spark, tmp_path).ensemble.trees) == 1
