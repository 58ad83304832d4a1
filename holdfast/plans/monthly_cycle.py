"""The monthly production run: retrain, score and consolidate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.boosting import BoostingParams
from holdfast.operators.frames import select_columns
from holdfast.plans.reporting import consolidate
from holdfast.plans.scoring import refresh_predictions
from holdfast.plans.stages import run_stages
from holdfast.plans.training import retrain_churn_model
from holdfast.settings import AS_OF
from holdfast.sources.storage import join_path, resolve_output_folder
from holdfast.sources.tables import read_table


def monthly_churn_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    patience: int = BoostingParams.patience,
) -> DataFrame:
    """Retrain the live model, score the latest month with it, and consolidate all divisions' results.

    Stages exchange data through the ``model``, ``predictions`` and ``reporting`` subdirectories. Rerunning
    with the same directory and date resumes from the first incomplete stage. Returns the consolidated
    scores. ``patience`` is passed to ``retrain_churn_model``.
    """
    run_dir = resolve_output_folder(spark, output_dir)
    model_dir, predictions_dir, reporting_dir = (
        join_path(run_dir, name) for name in ("model", "predictions", "reporting")
    )
    stages = {
        "retrain": lambda: retrain_churn_model(
            spark, data_dir, model_dir, as_of=as_of, patience=patience
        ),
        "refresh": lambda: refresh_predictions(
            spark, data_dir, predictions_dir, as_of=as_of, model_dir=model_dir
        ),
        "consolidate": lambda: consolidate(
            spark,
            data_dir,
            reporting_dir,
            fresh={"hcm_scores": read_table(spark, predictions_dir, "predictions")},
        ),
    }
    run_stages(
        spark,
        run_dir,
        stages,
        {"data_dir": data_dir, "as_of": as_of, "patience": patience},
    )
    return select_columns(
        read_table(spark, reporting_dir, "scores"),
        "division",
        "row_id",
        "raw_probability",
        "churn_probability",
    )
