"""Model evaluation jobs: AUC, calibration, learning curve, feature importance and backtests."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import (
    HOLDING_KEY,
    HOLDING_MONTH_KEY,
    LIVE_FEATURES,
    TARGET_COLUMN,
)
from holdfast.functions.dates import format_year_month
from holdfast.functions.numbers import log_bucket_index, softplus
from holdfast.functions.row_ids import SEPARATOR
from holdfast.functions.sql import literal_list
from holdfast.models.calibration import curve_table, fit_isotonic_curve
from holdfast.models.scoring import (
    ChurnModel,
    count_leaf_rows,
    compute_feature_importance,
    load_ensemble,
    load_model,
    score,
    compute_staged_margins,
)
from holdfast.operators.frames import (
    aggregate,
    with_columns,
    last_per_key,
    lookup_join,
    melt,
    select_columns,
)
from holdfast.operators.labels import (
    get_first_churn_events,
    in_run_up,
    precedes_event_expr,
)
from holdfast.operators.metrics import (
    auc_of_counts,
    confusion,
    estimated_auc,
    exact_auc,
    score_counts,
)
from holdfast.operators.profiling import with_overall_period
from holdfast.operators.splits import split_by_time_and_parent, with_latest_month
from holdfast.plans.preparation import study_rows
from holdfast.session import run_concurrently
from holdfast.settings import (
    AS_OF,
    CALIBRATION_CHURN_WEIGHT,
    CHURN_WEIGHT,
    LABEL_MAX_LEAD_MONTHS,
    LABEL_MIN_LEAD_MONTHS,
    OUT_OF_TIME,
)
from holdfast.sources.csv_files import write_csv
from holdfast.sources.storage import checkpoint, resolve_output_folder
from holdfast.sources.tables import materialize, read_table, write_table

log = logging.getLogger(__name__)

DATASET_EXPR = "CASE test_flag WHEN 0 THEN 'train' WHEN 1 THEN 'test' ELSE 'unknown' END AS dataset"
SCORES = {"raw": "raw_probability", "calibrated": "churn_probability"}
PERIODS = ("development", "out_of_time")
AUC_CELLS_PER_OCTAVE = 512


def _unpivot_scores(
    df: DataFrame, id_columns: list[str], score_columns: dict[str, str] = SCORES
) -> DataFrame:
    entries = (
        {"score_name": f"'{name}'", "score": column}
        for name, column in score_columns.items()
    )
    return melt(df, [*id_columns, TARGET_COLUMN], entries).where("score IS NOT NULL")


def hard_label_auc(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and AUC of the accountancy model's binary predictions, per dataset."""
    scores_df = read_table(spark, data_dir, "accountancy_scores")
    return confusion(
        score_counts(scores_df, [DATASET_EXPR], f"raw_probability > {threshold}D"),
        ["dataset"],
        "score",
    )


def probability_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the accountancy model's raw and calibrated scores, per dataset."""
    scores_df = _unpivot_scores(
        read_table(spark, data_dir, "accountancy_scores"), [DATASET_EXPR]
    )
    return exact_auc(scores_df, ["dataset", "score_name"], "score")


def probability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scores into ten bins with their observed churn rates, per product family, dataset and score type."""
    family_expr = f"split_part(row_id, '{SEPARATOR}', 1) AS product_family"
    return aggregate(
        _unpivot_scores(
            read_table(spark, data_dir, "accountancy_scores"),
            [family_expr, DATASET_EXPR],
        ),
        [
            "product_family",
            "dataset",
            "score_name",
            "int(least(floor(10 * score), 9)) AS score_bin",
        ],
        row_count="count(*)",
        labelled_rows=f"count({TARGET_COLUMN})",
        mean_score="avg(score)",
        churn_rate=f"avg({TARGET_COLUMN})",
    )


def fit_isotonic_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    churn_weight: int = CALIBRATION_CHURN_WEIGHT,
) -> DataFrame:
    """Fit a calibration curve on the accountancy model's training rows and apply it to each distinct raw score.

    The curve is saved as ``calibration_points``.
    """
    scores_df = read_table(spark, data_dir, "accountancy_scores").where(
        "raw_probability IS NOT NULL"
    )
    curve = fit_isotonic_curve(
        score_counts(scores_df.where("test_flag = 0"), [], "raw_probability"),
        churn_weight,
    )
    write_table(
        curve_table(spark, curve),
        resolve_output_folder(spark, output_dir),
        "calibration_points",
    )
    distinct_scores_df = aggregate(scores_df, ["raw_probability"], row_count="count(*)")
    return distinct_scores_df.withColumn(
        "calibrated_probability", curve.applied_to("raw_probability")
    )


def learning_curve(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute weighted log loss and exact AUC on the feature export after each tree, and flag the best iteration."""
    ensemble = load_ensemble(spark, model_dir or data_dir)
    margins_df = compute_staged_margins(
        read_table(spark, data_dir, "feature_export"), ensemble, [TARGET_COLUMN]
    )
    loss_expr = f"{CHURN_WEIGHT} * positives * {softplus('-score')} + negatives * {softplus('score')}"
    # This window runs after aggregation, on just one row per tree.
    best_iteration_expr = "first(tree_count) OVER (PARTITION BY auc IS NULL ORDER BY auc DESC, tree_count)"
    return exact_auc(margins_df, ["tree_count"], "margin", loss=loss_expr).selectExpr(
        "tree_count",
        f"loss / ({CHURN_WEIGHT} * positives + negatives) AS log_loss",
        "auc",
        f"auc IS NOT NULL AND tree_count = {best_iteration_expr} AS is_best",
    )


def model_feature_importance(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank the live features by how much their splits change predictions on the feature export."""
    ensemble = load_ensemble(spark, model_dir or data_dir)
    leaf_counts = count_leaf_rows(
        read_table(spark, data_dir, "feature_export"), ensemble
    )
    return compute_feature_importance(spark, ensemble, leaf_counts, LIVE_FEATURES)


def approx_probability_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.005,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate a saved model's monthly and overall AUC to within ``tolerance``, to monitor for degradation.

    The estimate uses a score histogram, which also gives an error bound. If the scores fall into so few
    buckets that the bound exceeds the tolerance, the exact AUC is computed instead.
    """
    model = ChurnModel(load_ensemble(spark, model_dir or data_dir))
    scored_df = score(read_table(spark, data_dir, "feature_export"), model)
    class_count_exprs = {"positives": "sum(positives)", "negatives": "sum(negatives)"}
    buckets_df = aggregate(
        scored_df,
        [
            "month_start",
            f"{log_bucket_index('raw_probability', AUC_CELLS_PER_OCTAVE)} AS cell",
        ],
        positives=f"count_if({TARGET_COLUMN} = 1)",
        negatives=f"count_if({TARGET_COLUMN} = 0)",
        low="min(raw_probability)",
        high="max(raw_probability)",
    )
    buckets_df = with_overall_period(buckets_df, format_year_month("month_start"))
    buckets_df = aggregate(
        buckets_df,
        ["period", "cell"],
        **class_count_exprs,
        low="min(low)",
        high="max(high)",
    )
    auc_df = checkpoint(estimated_auc(buckets_df, ["period"]))
    if not auc_df.where(f"error > {tolerance}D").isEmpty():
        counts_df = with_overall_period(
            score_counts(scored_df, ["month_start"], "raw_probability"),
            format_year_month("month_start"),
        )
        auc_df = auc_of_counts(
            aggregate(counts_df, ["period", "score"], **class_count_exprs), ["period"]
        )
    return auc_df.selectExpr("period", *class_count_exprs, "auc AS auc_estimate")


def investigate_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Return a saved model's raw and calibrated scores for the study dataset, with the observed outcomes.

    Writes ``PERIOD_raw`` and ``PERIOD_calibrated`` as CSV for the development and out-of-time periods,
    and ``auc`` with the AUC per period and score type.
    """
    folder = resolve_output_folder(spark, output_dir)
    model, study_df = run_concurrently(
        spark,
        partial(load_model, spark, model_dir or data_dir),
        partial(study_rows, spark, data_dir, LIVE_FEATURES),
    )
    scored_df = score(
        split_by_time_and_parent(study_df, ["test"], OUT_OF_TIME, seed), model
    ).selectExpr(
        "line_no",
        *HOLDING_MONTH_KEY,
        "if(dataset = 'out_of_time', dataset, 'development') AS period",
        "int(dataset = 'test') AS test_flag",
        TARGET_COLUMN,
        *SCORES.values(),
        "margin",
    )
    scored_df = materialize(scored_df)

    def report_auc() -> dict:
        unpivoted_df = _unpivot_scores(
            scored_df, ["period"], {**SCORES, "margin": "margin"}
        )
        auc_df = checkpoint(exact_auc(unpivoted_df, ["period", "score_name"], "score"))
        write_csv(auc_df, folder, "auc")
        auc_by_key = {(row.period, row.score_name): row.auc for row in auc_df.collect()}
        log.info(
            "out-of-time AUC: %s raw, %s calibrated",
            *(auc_by_key.get(("out_of_time", name)) for name in SCORES),
        )
        return auc_by_key

    def export_scores(period: str, name: str) -> None:
        export_df = select_columns(
            scored_df.where(f"period = '{period}'"),
            "line_no",
            *HOLDING_MONTH_KEY,
            "test_flag",
            TARGET_COLUMN,
            SCORES[name],
        )
        write_csv(export_df, folder, f"{period}_{name}")

    export_tasks = (
        partial(export_scores, period, name) for period in PERIODS for name in SCORES
    )
    aucs, *_ = run_concurrently(spark, report_auc, *export_tasks)
    auc_literals = literal_list(aucs.get((period, "margin")) for period in PERIODS)
    result_df = scored_df.drop("child_id", "month_start", "margin")
    return with_columns(
        result_df, period_auc=f"double(if(period = '{PERIODS[0]}', {auc_literals}))"
    )


def backtest_published_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare published scores with the churn later recorded in the ledger, per scored month.

    Uses only the latest score for each ``row_id``, and only months whose outcomes are fully known.
    """
    ledger_df = read_table(spark, data_dir, "revenue_ledger")
    published_df = select_columns(
        read_table(spark, data_dir, "hcm_scores"),
        "row_id",
        "scored_at",
        *HOLDING_MONTH_KEY,
        "churn_probability",
    )
    latest_df = with_latest_month(
        last_per_key(published_df, ["row_id"], ["scored_at"]), ledger_df
    )
    matured_df = latest_df.where(
        f"month_start <= add_months(newest_month, -{LABEL_MAX_LEAD_MONTHS})"
    )
    outcomes_df = lookup_join(
        matured_df, get_first_churn_events(ledger_df, as_of), HOLDING_KEY
    ).where(f"NOT ({in_run_up('first_any_churn')})")
    churned_expr = precedes_event_expr(
        "first_any_churn", LABEL_MIN_LEAD_MONTHS, LABEL_MAX_LEAD_MONTHS
    )
    outcomes_df = with_columns(outcomes_df, any_churn=f"int({churned_expr})")
    count_expr = "(positives + negatives)"
    return exact_auc(
        outcomes_df,
        ["month_start"],
        "churn_probability",
        expected=f"score * {count_expr}",
    ).selectExpr(
        "month_start",
        f"{count_expr} AS scored",
        "positives AS churned",
        f"positives / {count_expr} AS churn_rate",
        f"expected / {count_expr} AS mean_probability",
        "auc",
    )
