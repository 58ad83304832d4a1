"""Isotonic calibration: a monotonic mapping from raw model scores to observed churn rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from holdfast.operators.frames import collect_bounded, create_small_df
from holdfast.sources.tables import SCHEMAS

# A curve's steps are distinct fractions of its n training rows, so there are at most about n^(2/3) of them,
# and typically n^(1/3). The curve is copied to every task, so its size is checked on fit and on load.
MAX_CURVE_POINTS = 4_000_000
# The last digits of the fit depend on how Spark partitions the scores. Rounding makes reruns reproducible.
_DECIMALS = 12


@dataclass(frozen=True)
class CalibrationCurve:
    """A piecewise-linear curve through points in ascending order, constant outside their range."""

    raw: np.ndarray
    calibrated: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated scores, or NaNs if the curve has no points."""
        if not len(self.raw):
            return np.full(len(scores), np.nan)
        # Clamp to the next point's value, since floating-point error could otherwise break monotonicity.
        upper_bound = self.calibrated.take(
            np.searchsorted(self.raw, scores), mode="clip"
        )
        return np.minimum(np.interp(scores, self.raw, self.calibrated), upper_bound)

    def applied_to(self, score_expr: str) -> Column:
        """Return a column of calibrated scores, given a column name or SQL expression for the raw scores."""

        @F.arrow_udf(DoubleType())
        def calibrate(scores: pa.Array) -> pa.Array:
            return pa.array(
                self(scores.to_numpy(zero_copy_only=False)), from_pandas=True
            )

        return calibrate(F.expr(score_expr))


IDENTITY_CURVE = CalibrationCurve(np.array([0.0, 1.0]), np.array([0.0, 1.0]))


def fit_isotonic_curve(counts_df: DataFrame, churn_weight: int = 1) -> CalibrationCurve:
    """Fit an isotonic regression of churn on score, weighting each churn row by ``churn_weight``.

    Expects ``score_counts`` output, with one row per distinct score, so a frequent score cannot cause partition skew.
    """
    weight = f"double(positives * {churn_weight} + negatives)"
    points_df = counts_df.selectExpr(
        "score",
        f"positives * {churn_weight} / {weight} AS label",
        f"{weight} AS weight",
    )
    model = IsotonicRegression(featuresCol="score", weightCol="weight").fit(points_df)
    if len(boundaries := model.boundaries.toArray()) > MAX_CURVE_POINTS:
        raise ValueError(f"found more than {MAX_CURVE_POINTS:,} calibration points")
    return CalibrationCurve(boundaries, model.predictions.toArray().round(_DECIMALS))


def curve_from_table(points_df: DataFrame) -> CalibrationCurve:
    """Build a curve from a ``calibration_points`` table."""
    points = sorted(collect_bounded(points_df, MAX_CURVE_POINTS, "calibration points"))
    return CalibrationCurve(
        np.array([row.raw_score for row in points]),
        np.array([row.calibrated_score for row in points]),
    )


def curve_table(spark: SparkSession, curve: CalibrationCurve) -> DataFrame:
    """Convert a curve to a ``calibration_points`` table."""
    records = (
        {"raw_score": raw, "calibrated_score": value}
        for raw, value in zip(curve.raw, curve.calibrated)
    )
    return create_small_df(spark, records, SCHEMAS["calibration_points"])
