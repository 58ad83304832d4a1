"""The churn model as ``pyspark.ml`` stages, for use with ``Pipeline``, ``CrossValidator`` and model stores.

Once fitted, the pipeline from :func:`build_churn_pipeline` takes raw rows: it imputes, clips and winsorizes the
features, then adds the margin and the raw and calibrated scores. It is saved and loaded like any ``PipelineModel``.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import LIVE_FEATURES, TARGET_COLUMN
from holdfast.functions.sql import quoted
from holdfast.models.boosting import BoostingParams
from holdfast.models.scoring import ChurnModel, load_model, save_model, score
from holdfast.models.training import LIVE_SETTINGS, fit_model
from holdfast.operators.cleaning import (
    FeatureTreatment,
    fit_treatments,
    apply_treatments,
    treatments_from_table,
    treatments_to_table,
)
from holdfast.operators.frames import select_columns, require_columns
from holdfast.operators.metrics import exact_auc
from holdfast.operators.splits import split_by_parent
from holdfast.settings import CALIBRATION_CHURN_WEIGHT, WINSORIZE_FRACTIONS
from holdfast.sources.tables import materialize, read_table, write_table

# Maps Spark ML param names to BoostingParams fields.
_PARAM_TO_SETTING = {
    "learningRate": "learning_rate",
    "maxDepth": "max_depth",
    "maxTrees": "max_trees",
    "l2Penalty": "l2_penalty",
    "maxThresholds": "max_thresholds",
    "churnWeight": "churn_weight",
    "patience": "patience",
    "seed": "seed",
}


def _make_param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _TableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_tables(self.sparkSession, path)


class _TableModelReader(DefaultParamsReader):
    def load(self, path: str) -> Model:
        model = super().load(path)
        model.load_tables(self.sparkSession, path)
        return model


class _TablePersistenceMixin(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin that persists a model's fitted state as Parquet tables alongside its params."""

    def write(self) -> _TableModelWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> _TableModelReader:
        return _TableModelReader(cls)


class _PreparationParams(HasInputCols):
    fillGaps = _make_param(
        "fillGaps",
        "whether nulls become the feature's median",
        TypeConverters.toBoolean,
    )
    tailShares = _make_param(
        "tailShares", "by feature, the share of its values that is capped at each tail"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            inputCols=list(LIVE_FEATURES), fillGaps=True, tailShares=WINSORIZE_FRACTIONS
        )


class Preparation(
    Estimator, _PreparationParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes exact medians and winsorization limits for the ``inputCols``."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "PreparationModel":
        options = map(
            self.getOrDefault, (self.inputCols, self.fillGaps, self.tailShares)
        )
        return self._copyValues(PreparationModel(fit_treatments(dataset, *options)))


class PreparationModel(Model, _PreparationParams, _TablePersistenceMixin):
    """Imputes, clips and winsorizes the features, overwriting the input columns."""

    def __init__(self, treatments: Sequence[FeatureTreatment] = ()):
        super().__init__()
        self.treatments = treatments

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.getInputCols())
        return apply_treatments(dataset, self.treatments)

    def save_tables(self, spark: SparkSession, path: str) -> None:
        write_table(
            treatments_to_table(spark, self.treatments), path, "model_preparation"
        )

    def load_tables(self, spark: SparkSession, path: str) -> None:
        self.treatments = treatments_from_table(
            read_table(spark, path, "model_preparation")
        )


class _TreeParams(HasInputCols, HasSeed):
    learningRate = _make_param(
        "learningRate", "how far each tree moves the margin", TypeConverters.toFloat
    )
    maxDepth = _make_param(
        "maxDepth", "the most splits on a path", TypeConverters.toInt
    )
    maxTrees = _make_param(
        "maxTrees", "how many trees are fitted before the cut", TypeConverters.toInt
    )
    l2Penalty = _make_param(
        "l2Penalty", "the penalty on squared leaf values", TypeConverters.toFloat
    )
    maxThresholds = _make_param(
        "maxThresholds", "the most thresholds of a feature", TypeConverters.toInt
    )
    churnWeight = _make_param(
        "churnWeight",
        "the weight of a churn row in the trees' loss",
        TypeConverters.toFloat,
    )
    patience = _make_param(
        "patience",
        "after so many trees without a better AUC, fitting ends",
        TypeConverters.toInt,
    )
    calibrationWeight = _make_param(
        "calibrationWeight",
        "how often a churn row counts in the curve",
        TypeConverters.toInt,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            **{
                name: getattr(LIVE_SETTINGS, setting)
                for name, setting in _PARAM_TO_SETTING.items()
            }
        )
        self._setDefault(
            inputCols=list(LIVE_FEATURES), calibrationWeight=CALIBRATION_CHURN_WEIGHT
        )


class CalibratedTrees(
    Estimator, _TreeParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits boosted trees with isotonic calibration. Requires ``parent_id`` and ``any_churn`` columns.

    20% of customers are held out for validation, and the ensemble is truncated at its best validation AUC.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "CalibratedTreesModel":
        features = self.getInputCols()
        settings = BoostingParams(
            **{
                setting: self.getOrDefault(name)
                for name, setting in _PARAM_TO_SETTING.items()
            }
        )
        split_df = split_by_parent(
            select_columns(dataset, "parent_id", TARGET_COLUMN, *features),
            ["validation"],
            self.getSeed(),
        )
        result = fit_model(
            materialize(split_df),
            features,
            settings,
            self.getOrDefault(self.calibrationWeight),
        )
        return self._copyValues(CalibratedTreesModel(result.model))


class CalibratedTreesModel(Model, _TreeParams, _TablePersistenceMixin):
    """Adds ``margin``, ``raw_probability`` and the calibrated ``churn_probability``."""

    def __init__(self, model: ChurnModel | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(dataset, self.model)

    def save_tables(self, spark: SparkSession, path: str) -> None:
        save_model(spark, self.model, path)

    def load_tables(self, spark: SparkSession, path: str) -> None:
        self.model = load_model(spark, path)


class ExactAuc(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """Computes the exact ROC AUC of ``scoreCol`` against ``any_churn``, or NaN if a class is absent."""

    scoreCol = _make_param("scoreCol", "the score to judge", TypeConverters.toString)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(scoreCol="raw_probability")
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        auc = (
            exact_auc(dataset, [], quoted(self.getOrDefault(self.scoreCol))).first().auc
        )
        return float("nan") if auc is None else auc


def build_churn_pipeline(
    features: Sequence[str] = LIVE_FEATURES, **tree_params
) -> Pipeline:
    """Build the preprocessing, boosting and calibration pipeline. ``tree_params`` override the live model's settings."""
    features = list(features)
    return Pipeline(
        stages=[
            Preparation(inputCols=features),
            CalibratedTrees(inputCols=features, **tree_params),
        ]
    )
