"""Model scoring on DataFrames, and model persistence.

Scoring never shuffles rows. Only the feature columns are sent to Python, in Arrow batches. The trees are
not evaluated in SQL because an ensemble's thousands of branches would be too large for the JVM to compile.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from holdfast.functions.sql import double_array, literal, quoted
from holdfast.models.calibration import (
    IDENTITY_CURVE,
    CalibrationCurve,
    curve_from_table,
    curve_table,
)
from holdfast.models.shapley import TreeShapExplainer
from holdfast.models.trees import Ensemble, ensemble_from_table, ensemble_to_table
from holdfast.operators.cleaning import (
    FeatureTreatment,
    treatments_from_table,
    treatments_to_table,
)
from holdfast.operators.frames import (
    aggregate,
    with_columns,
    require_columns,
    create_small_df,
)
from holdfast.session import run_concurrently
from holdfast.sources.tables import get_catalog_namespace, read_table
from holdfast.sources.versions import latest_version, publish_report

SCORE_COLUMNS = ("margin", "raw_probability", "churn_probability")


@dataclass(frozen=True)
class ChurnModel:
    """A boosted tree ensemble with its calibration curve and the feature preprocessing used in training."""

    ensemble: Ensemble
    curve: CalibrationCurve = IDENTITY_CURVE
    treatments: Sequence[FeatureTreatment] = ()

    def treatments_of(self, features: Sequence[str]) -> list[FeatureTreatment]:
        """Return each feature's treatment. Features without a saved treatment are only clipped to their valid range."""
        saved = {treatment.feature: treatment for treatment in self.treatments}
        return [saved.get(name, FeatureTreatment(name)) for name in features]

    def fingerprint(self) -> str:
        """Return a hash of the ensemble and the calibration curve."""
        arrays = [
            arr
            for tree in self.ensemble.trees
            for arr in (tree.feature, tree.threshold, tree.left, tree.value)
        ]
        values = [
            arr.tolist() for arr in (*arrays, self.curve.raw, self.curve.calibrated)
        ]
        return hashlib.sha256(
            repr((self.ensemble.features, values)).encode()
        ).hexdigest()[:16]


def _resolve_model_dir(spark: SparkSession, folder: str) -> str:
    """Return the latest model version's path, or ``folder`` itself if it is unversioned or a catalog namespace."""
    try:
        return (
            folder
            if get_catalog_namespace(folder)
            else latest_version(spark, folder, "model")
        )
    except FileNotFoundError:
        return folder


def load_ensemble(spark: SparkSession, folder: str) -> Ensemble:
    """Load the tree ensemble from a model folder."""
    return ensemble_from_table(
        read_table(spark, _resolve_model_dir(spark, folder), "model_trees")
    )


def load_model(
    spark: SparkSession, folder: str, with_treatments: bool = False
) -> ChurnModel:
    """Load the ensemble and calibration curve from a folder, optionally with the imputation values and caps."""
    read_model_table = partial(read_table, spark, _resolve_model_dir(spark, folder))
    components = run_concurrently(
        spark,
        lambda: ensemble_from_table(read_model_table("model_trees")),
        lambda: curve_from_table(read_model_table("calibration_points")),
        lambda: (
            treatments_from_table(read_model_table("model_preparation"))
            if with_treatments
            else ()
        ),
    )
    return ChurnModel(*components)


def save_model(spark: SparkSession, model: ChurnModel, folder: str) -> None:
    """Atomically save the model as the next version in the folder. Earlier versions are retained."""
    tables = {
        "model_trees": ensemble_to_table(spark, model.ensemble),
        "calibration_points": curve_table(spark, model.curve),
    }
    if model.treatments:
        tables["model_preparation"] = treatments_to_table(spark, model.treatments)
    publish_report(spark, tables, folder, "model", None)


def _build_feature_array(df: DataFrame, ensemble: Ensemble) -> Column:
    require_columns(df, ensemble.features)
    return F.expr(f"CAST({double_array(ensemble.features)} AS array<double>)")


def _to_feature_major_matrix(rows: pa.ListArray, ensemble: Ensemble) -> np.ndarray:
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(rows), len(ensemble.features)).T)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix of shape (width, row_count) to an Arrow array with one list per row."""
    width, row_count = matrix.shape
    offsets = np.arange(row_count + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.T.ravel(), from_pandas=True)
    )


def score(df: DataFrame, model: ChurnModel, explain: Sequence[str] = ()) -> DataFrame:
    """Add the ``margin``, ``raw_probability`` and calibrated ``churn_probability`` columns.

    If ``explain`` lists features, also add ``base_log_odds`` and each feature's exact Shapley contribution to
    the margin as ``shap_FEATURE``. Fails fast if ``df`` is missing any of the model's features.
    """
    ensemble = model.ensemble
    explainer = TreeShapExplainer(ensemble) if explain else None

    @F.arrow_udf(ArrayType(DoubleType()))
    def evaluate(features: pa.Array) -> pa.Array:
        columns = _to_feature_major_matrix(features, ensemble)
        margin = ensemble.margins(columns)
        raw_probability = 1 / (1 + np.exp(-margin))
        contributions = explainer.contributions(columns) if explainer else []
        return _to_list_array(
            np.stack(
                [margin, raw_probability, model.curve(raw_probability), *contributions]
            )
        )

    exprs = {
        name: f"_figures[{position}]" for position, name in enumerate(SCORE_COLUMNS)
    }
    if explain:
        shap_exprs = {
            name: f"_figures[{position}]"
            for position, name in enumerate(ensemble.features, len(exprs))
        }
        exprs["base_log_odds"] = literal(ensemble.base_log_odds())
        exprs.update({f"shap_{name}": shap_exprs.get(name, "0D") for name in explain})
    return with_columns(
        df.withColumn("_figures", evaluate(_build_feature_array(df, ensemble))), **exprs
    ).drop("_figures")


def compute_staged_margins(
    df: DataFrame, ensemble: Ensemble, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per ``tree_count``, starting at 1, with its ``margin`` after that many trees."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def compute_cumulative_margins(features: pa.Array) -> pa.Array:
        columns = _to_feature_major_matrix(features, ensemble)
        leaf_values = np.array(
            [tree.value[tree.route(columns)] for tree in ensemble.trees]
        )
        return _to_list_array(
            np.cumsum(leaf_values.reshape(len(ensemble.trees), len(features)), axis=0)
        )

    keep_exprs = list(map(quoted, keep_columns))
    staged_df = df.withColumn(
        "_margins", compute_cumulative_margins(_build_feature_array(df, ensemble))
    )
    # A non-outer explode would make Spark evaluate the UDF twice, the first time only to filter out empty arrays.
    exploded_df = staged_df.selectExpr(
        *keep_exprs, "posexplode_outer(_margins) AS (position, margin)"
    )
    return exploded_df.where("position IS NOT NULL").selectExpr(
        *keep_exprs, "position + 1 AS tree_count", "margin"
    )


def count_leaf_rows(df: DataFrame, ensemble: Ensemble) -> list[np.ndarray]:
    """Count the rows that reach each leaf. Returns one array per tree, indexed by node."""
    offsets = np.cumsum([0, *(len(tree.left) for tree in ensemble.trees)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.int64)
        for batch in batches:
            columns = _to_feature_major_matrix(batch.column(0), ensemble)
            for offset, tree in zip(offsets, ensemble.trees):
                np.add.at(counts[offset:], tree.route(columns), 1)
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "size": counts[counts > 0]}
        )

    counts_df = df.select(
        _build_feature_array(df, ensemble).alias("features")
    ).mapInArrow(count_partition, "node long, size long")
    totals = aggregate(counts_df, ["node"], size="sum(size)").toArrow()
    counts = np.zeros(offsets[-1], np.int64)
    counts[totals["node"].to_numpy()] = totals["size"].to_numpy()
    return np.split(counts, offsets[1:-1])


def compute_feature_importance(
    spark: SparkSession,
    ensemble: Ensemble,
    leaf_counts: Sequence[np.ndarray],
    features: Sequence[str],
) -> DataFrame:
    """Rank features, most important first, by how much their splits change the scores of the counted rows.

    A split's change is the squared difference between the mean leaf values of its two children, weighted by
    n1 n2 / (n1 + n2). A feature's ``importance`` is the percentage of the total change due to its splits.
    """
    change = np.zeros(len(ensemble.features))
    split_counts = np.zeros(len(ensemble.features), int)
    for tree, counts in zip(ensemble.trees, leaf_counts):
        size = tree.subtree_sums(counts)
        mean = tree.subtree_sums(counts * tree.value) / np.maximum(size, 1)
        left = tree.left[tree.splits]
        weight = size[left] * size[left + 1] / np.maximum(size[tree.splits], 1)
        np.add.at(
            change,
            tree.feature[tree.splits],
            weight * (mean[left] - mean[left + 1]) ** 2,
        )
        np.add.at(split_counts, tree.feature[tree.splits], 1)
    importance = dict.fromkeys(features, 0.0) | dict(
        zip(ensemble.features, 100 * change / (change.sum() or 1))
    )
    split_count_by_feature = dict(zip(ensemble.features, split_counts))
    records = (
        {
            "feature": name,
            "split_count": split_count_by_feature.get(name, 0),
            "importance": importance[name],
            "importance_rank": rank,
        }
        for rank, name in enumerate(
            sorted(features, key=lambda name: (-importance[name], name)), start=1
        )
    )
    return create_small_df(
        spark,
        records,
        "feature string, split_count bigint, importance double, importance_rank int",
    )
