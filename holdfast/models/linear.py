"""Logistic regression and linear SVM baselines for the tree models.

Both are fitted on all rows with Newton's method. The hinge loss has no curvature, so it is smoothed, and the smoothing
is reduced until the duality gap shows that the unsmoothed objective is within tolerance of its minimum. MLlib's
``LinearSVC`` gives no such guarantee. A fitted model is a single SQL expression, so scoring runs entirely in the JVM.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal
from holdfast.models.newton import Design, Objective
from holdfast.operators.cleaning import MAX_FEATURES
from holdfast.operators.frames import collect_bounded, create_small_df
from holdfast.operators.scaling import Scale, learn_scales
from holdfast.session import run_concurrently
from holdfast.settings import CHURN_WEIGHT, LINEAR_PENALTY
from holdfast.sources.tables import read_table
from holdfast.sources.versions import latest_version, publish_report

# Maximum relative amount by which the hinge objective may exceed its minimum.
HINGE_GAP_TOLERANCE = 1e-4
_SMOOTHING_REDUCTION_FACTOR = 4
_ARTIFACT_NAME = "linear_models"
_TERMS_SCHEMA = """learner string, intercept double, position int, feature string, coefficient double, fill_value double,
    mean double, deviation double"""


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per standardized feature."""

    intercept: float
    coefficients: tuple[float, ...]
    scales: tuple[Scale, ...]

    def margin(self) -> str:
        """Return a SQL expression that computes the margin from raw feature columns."""
        terms = (
            f"{literal(weight)} * {scale.sql()}"
            for weight, scale in zip(self.coefficients, self.scales)
        )
        return " + ".join([literal(self.intercept), *terms])


def fit_linear_models(
    df: DataFrame,
    fill_values: Mapping[str, float | None],
    l2_penalty: float = LINEAR_PENALTY,
    churn_weight: float = CHURN_WEIGHT,
) -> dict[str, LinearModel]:
    """Fit the 'logistic' and 'svm' models, using the keys of ``fill_values`` as features.

    Each minimizes the weighted mean loss plus ``l2_penalty`` times the sum of squared coefficients. Constant features
    get a coefficient of 0. With a single class only the intercept is nonzero, and empty input gives an all-zero model.
    """
    if not fill_values or l2_penalty <= 0:
        raise ValueError("a linear model needs features and a positive penalty")
    scales = learn_scales(df, fill_values)
    with Design(df, scales, churn_weight) as design:
        scaled_l2 = l2_penalty * (design.total_weight or 1)
        solutions = run_concurrently(
            df.sparkSession,
            lambda: _fit_logistic(design, scaled_l2),
            lambda: _fit_svm(design, scaled_l2),
        )
    return {
        name: _build_model(weights.tolist(), scales)
        for name, weights in zip(("logistic", "svm"), solutions)
    }


def _build_model(weights: Sequence[float], scales: Sequence[Scale]) -> LinearModel:
    return LinearModel(weights[0], tuple(weights[1:]), tuple(scales))


def _fit_logistic(design: Design, l2_penalty: float) -> np.ndarray:
    return design.minimize(
        Objective(l2_penalty), list(range(design.width)), np.zeros(design.width), 1e-10
    ).point


def _fit_svm(design: Design, l2_penalty: float) -> np.ndarray:
    columns = list(range(design.width))
    init_weights = np.zeros(design.width)
    prev_weights = None
    smoothing = 0.5
    while True:
        fit = design.minimize(
            Objective(l2_penalty, 1.0, smoothing),
            columns,
            init_weights,
            HINGE_GAP_TOLERANCE / 100,
        )
        if fit.gap <= HINGE_GAP_TOLERANCE * max(fit.value, 1):
            return fit.point
        # The solution is roughly linear in the smoothing parameter, so extrapolate to warm-start the next solve.
        init_weights = (
            fit.point
            if prev_weights is None
            else fit.point + (fit.point - prev_weights) / _SMOOTHING_REDUCTION_FACTOR
        )
        prev_weights = fit.point
        smoothing = smoothing / _SMOOTHING_REDUCTION_FACTOR


def build_terms_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per model and feature, with the coefficients and scaling parameters needed to score raw rows."""
    records = (
        {
            "learner": name,
            "intercept": model.intercept,
            "position": i,
            "coefficient": weight,
            **vars(scale),
        }
        for name, model in models.items()
        for i, (weight, scale) in enumerate(zip(model.coefficients, model.scales))
    )
    return create_small_df(spark, records, _TERMS_SCHEMA)


def save_linear_models(
    spark: SparkSession, models: Mapping[str, LinearModel], path: str
) -> None:
    """Atomically publish the models as a new version under ``path``."""
    publish_report(
        spark, {"terms": build_terms_table(spark, models)}, path, _ARTIFACT_NAME, None
    )


def load_linear_models(spark: SparkSession, path: str) -> dict[str, LinearModel]:
    """Load the latest version of the models saved under ``path``, keyed by name."""
    terms_df = read_table(spark, latest_version(spark, path, _ARTIFACT_NAME), "terms")
    weights_by_model = {}
    scales = {}
    for term in sorted(
        collect_bounded(terms_df, MAX_FEATURES, "linear terms"),
        key=lambda term: term.position,
    ):
        weights_by_model.setdefault(term.learner, [term.intercept]).append(
            term.coefficient
        )
        scales.setdefault(term.learner, []).append(
            Scale(term.feature, term.fill_value, term.mean, term.deviation)
        )
    return {
        name: _build_model(weights, scales[name])
        for name, weights in weights_by_model.items()
    }
