"""Jobs that measure how the exported features are associated with churn and with each other."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import (
    CATEGORICAL_FEATURES,
    FLAG_FEATURES,
    LABEL_COLUMNS,
    NUMERIC_FEATURES,
)
from holdfast.functions.sql import literal_list
from holdfast.operators.contingency import categorical_associations, cross_tabulate
from holdfast.operators.correlation import (
    both_directions,
    cross_correlations,
    pair_moments,
    pair_significance,
)
from holdfast.operators.screening import (
    Verdict,
    filled_customers,
    last_line_per_parent,
    prune,
    screening_report,
    verdicts_table,
)
from holdfast.operators.significance import target_tests
from holdfast.settings import AS_OF, HIGH_CORRELATION
from holdfast.sources.storage import resolve_output_folder
from holdfast.sources.tables import read_table
from holdfast.sources.versions import publish_report

TEST_REPORT_NAME = "feature tests"


def chi2_target_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of each flag against each churn label."""
    tests_df = target_tests(
        read_table(spark, data_dir, "feature_export"), [], FLAG_FEATURES, LABEL_COLUMNS
    )
    return tests_df.selectExpr(
        "target", "feature", "row_count", "test_score AS chi2_score", "p_value"
    )


def anova_target_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of each numeric feature against each churn label."""
    tests_df = target_tests(
        read_table(spark, data_dir, "feature_export"),
        NUMERIC_FEATURES,
        [],
        LABEL_COLUMNS,
    )
    return tests_df.drop("test_name").withColumnRenamed("test_score", "f_score")


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contingency tables of observed and expected counts for each pair of flag or categorical features."""
    return cross_tabulate(
        read_table(spark, data_dir, "feature_export"),
        (*FLAG_FEATURES, *CATEGORICAL_FEATURES),
    )


def cramers_v_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias-corrected Cramer's V for each pair of flag or categorical features."""
    return categorical_associations(
        read_table(spark, data_dir, "feature_export"),
        (*FLAG_FEATURES, *CATEGORICAL_FEATURES),
    )


def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute Pearson correlations between numeric features in long format, using pairwise-complete rows."""
    pairs_df = pair_moments(
        read_table(spark, data_dir, "feature_export"), NUMERIC_FEATURES
    )
    return both_directions(pairs_df, ["row_count", "correlation"])


def point_biserial_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute point-biserial correlation between each flag and each numeric feature."""
    pairs_df = pair_moments(
        read_table(spark, data_dir, "feature_export"),
        (*FLAG_FEATURES, *NUMERIC_FEATURES),
    )
    return (
        both_directions(pairs_df, ["row_count", "correlation"])
        .toDF("flag", "measure", "row_count", "correlation")
        .where(
            f"flag IN ({literal_list(FLAG_FEATURES)}) AND measure IN ({literal_list(NUMERIC_FEATURES)})"
        )
    )


def pair_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p-value for the association between each pair of features, using one row per customer."""
    customers_df = last_line_per_parent(
        read_table(spark, data_dir, "feature_export"),
        (*NUMERIC_FEATURES, *FLAG_FEATURES),
    )
    return pair_significance(customers_df, NUMERIC_FEATURES, FLAG_FEATURES)


def cross_correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson, point-biserial and Cramer's V correlations on one imputed row per customer; flag high values."""
    customers_df = filled_customers(
        read_table(spark, data_dir, "feature_export"), NUMERIC_FEATURES, FLAG_FEATURES
    )
    return cross_correlations(
        customers_df, NUMERIC_FEATURES, FLAG_FEATURES, HIGH_CORRELATION
    )


def _build_screening_report(export_df: DataFrame) -> dict[str, DataFrame]:
    return screening_report(
        filled_customers(export_df, NUMERIC_FEATURES, FLAG_FEATURES),
        NUMERIC_FEATURES,
        FLAG_FEATURES,
    )


def feature_test_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Test every feature for association with churn, using one imputed row per customer.

    Publishes the test results, significant features and cross-correlations, sorted by ascending p-value or
    descending correlation, as the next version of the ``feature tests`` report.
    """
    report = _build_screening_report(read_table(spark, data_dir, "feature_export"))
    by_p_value = F.asc_nulls_last("p_value")
    sort_orders = {
        "all_tests": by_p_value,
        "significant_features": by_p_value,
        "cross_correlations": F.desc("correlation"),
    }
    sorted_tables = {name: df.orderBy(sort_orders[name]) for name, df in report.items()}
    publish_report(
        spark,
        sorted_tables,
        resolve_output_folder(spark, output_dir),
        TEST_REPORT_NAME,
        as_of,
    )
    return report["all_tests"]


def prune_export_features(export_df: DataFrame) -> list[Verdict]:
    """Screen and prune the numeric and flag features of a feature export."""
    report = _build_screening_report(export_df)
    return prune(report["all_tests"], report["cross_correlations"])


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features unrelated to churn, keep the strongest in each correlated group, and report those it replaces."""
    return verdicts_table(
        spark, prune_export_features(read_table(spark, data_dir, "feature_export"))
    )
