"""Dashboard reporting jobs: churn by segment, revenue and renewals at risk, and cross-division consolidation."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import (
    HOLDING_KEY,
    HOLDING_MONTH_KEY,
    PARENT_MONTH_KEY,
    STUDY_FEATURES,
    TARGET_COLUMN,
)
from holdfast.functions.row_ids import row_id, row_id_part
from holdfast.functions.sql import literal
from holdfast.operators.frames import (
    aggregate,
    with_columns,
    last_per_key,
    lookup_join,
    select_columns,
    create_small_df,
)
from holdfast.operators.matrix import full_matrix, scoring_source, with_profile
from holdfast.plans.ledger import MATRIX_COLUMNS
from holdfast.plans.scoring import attribution_long_table, publish_newest_month
from holdfast.session import run_concurrently
from holdfast.settings import AS_OF, DIVISION
from holdfast.sources.csv_files import write_csv
from holdfast.sources.storage import checkpoint, join_path, resolve_output_folder
from holdfast.sources.tables import read_table, find_undeclared_columns
from holdfast.sources.versions import write_bundle

# Each account is assigned the first ARR limit (exclusive upper bound) and the first interaction band that it matches.
ARR_LIMITS = (5_000, 10_000, 15_000, 20_000, 25_000, 1_000_000)
INTERACTION_BANDS = ("=1", "<5", "<10", "<15", "<20", "<100")

RESULT_TYPES = ("scores", "renewals", "contacts")
# Maps each division's label to its table name prefix.
DIVISIONS = {"HCM": "hcm", "Accountancy": "accountancy"}
# Columns returned by the consolidation jobs. The tables they write keep all columns from every division.
CONSOLIDATED_COLUMNS = (
    "result",
    "division",
    "row_id",
    "renewal_id",
    "contact_id",
    *HOLDING_MONTH_KEY,
    "raw_probability",
    "churn_probability",
    "shap_discount_pct",
    TARGET_COLUMN,
    "renewal_date",
    "renewal_value",
    "price_increase_pct",
    "auto_renew",
    "is_primary",
    "contact_name",
    "email",
    "job_role",
    "notes",
)
EXPLANATION_COLUMNS = (
    "result",
    "division",
    "row_id",
    *HOLDING_MONTH_KEY,
    "feature",
    "feature_label",
    "feature_value",
    "shap_value",
    "abs_shap_value",
    "churn_probability",
    "expected_value",
    "test_flag",
    TARGET_COLUMN,
    "arr",
    "child_arr",
    "first_delta_arr_pct",
    "product_count",
    "discount_pct",
    "arr_vs_ly",
    "ltm_upsell_downsell_pct",
)


def churn_cross_cuts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute churn rates and customer counts by account size and contact frequency, including empty segments.

    Also writes the rates as the CSV pivot table ``churn_rate_grid``: a row per band and a column per ARR limit.
    """
    limit_cases = " ".join(
        f"WHEN child_arr < {limit} THEN {limit}" for limit in ARR_LIMITS
    )
    band_cases = " ".join(
        f"WHEN l12m_interactions {band} THEN array('{band}', 'all')"
        for band in INTERACTION_BANDS
    )
    export_df = read_table(spark, data_dir, "feature_export").where(
        f"child_arr >= 0 AND child_arr < {ARR_LIMITS[-1]}"
    )
    segmented_df = export_df.selectExpr(
        "*",
        f"CASE {limit_cases} END AS arr_limit",
        f"explode(CASE {band_cases} ELSE array('all') END) AS interactions_band",
    )
    segment_columns = ["arr_limit", "interactions_band"]
    metrics_df = aggregate(
        segmented_df,
        segment_columns,
        row_count="count(*)",
        customers="count(DISTINCT parent_id)",
        max_arr="max(child_arr)",
        churn_rate=f"avg({TARGET_COLUMN})",
    )
    all_segments_df = create_small_df(
        spark,
        (
            {"arr_limit": limit, "interactions_band": band}
            for limit in ARR_LIMITS
            for band in (*INTERACTION_BANDS, "all")
        ),
        "arr_limit int, interactions_band string",
    )
    summary_df = checkpoint(
        all_segments_df.join(metrics_df, segment_columns, "left").fillna(
            0, ["row_count", "customers"]
        )
    )
    pivot_df = (
        summary_df.groupBy("interactions_band")
        .pivot("arr_limit", list(ARR_LIMITS))
        .max("churn_rate")
    )
    write_csv(pivot_df, resolve_output_folder(spark, output_dir), "churn_rate_grid")
    return summary_df


def renewals_at_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return upcoming renewals with the holding's latest churn score, the value at risk and the customer contact."""
    renewals_df = (
        read_table(spark, data_dir, "hcm_renewals")
        .where(f"renewal_date >= {literal(as_of)}")
        .distinct()
    )
    scores_df = read_table(spark, data_dir, "hcm_scores").where(
        "churn_probability IS NOT NULL"
    )
    latest_scores_df = last_per_key(
        select_columns(scores_df, *HOLDING_MONTH_KEY, "scored_at", "churn_probability"),
        HOLDING_KEY,
        ["month_start", "scored_at"],
    )
    contacts_df = aggregate(
        read_table(spark, data_dir, "hcm_contacts"),
        ["parent_id"],
        contact_count="count(DISTINCT contact_id)",
        contact_id="coalesce(min(if(is_primary, contact_id, NULL)), min(contact_id))",
    )
    return lookup_join(
        lookup_join(renewals_df, latest_scores_df, HOLDING_KEY),
        contacts_df,
        ["parent_id"],
    ).selectExpr(
        "renewal_id",
        "parent_id",
        "renewal_date",
        "renewal_value",
        "month_start AS score_month",
        "churn_probability",
        "renewal_value * churn_probability AS value_at_risk",
        "coalesce(contact_count, 0) AS contact_count",
        "contact_id",
    )


def revenue_at_risk_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected churned revenue per scored month and account manager, using each row's latest score."""
    scores_df = select_columns(
        read_table(spark, data_dir, "hcm_scores"),
        "row_id",
        "scored_at",
        *PARENT_MONTH_KEY,
        "arr",
        "churn_probability",
    )
    latest_scores_df = last_per_key(scores_df, ["row_id"], ["scored_at"]).where(
        "arr IS NOT NULL AND churn_probability IS NOT NULL"
    )
    # Each parent has one manager per month, so pre-aggregate by parent and month to avoid join skew.
    parent_totals_df = aggregate(
        latest_scores_df,
        PARENT_MONTH_KEY,
        holdings="count(*)",
        arr="sum(arr)",
        arr_at_risk="sum(arr * churn_probability)",
        expected_losses="sum(churn_probability)",
    )
    managers_df = select_columns(
        read_table(spark, data_dir, "customer_profile"),
        "load_id",
        *PARENT_MONTH_KEY,
        "account_manager",
    )
    return aggregate(
        with_profile(parent_totals_df, managers_df),
        ["month_start", "coalesce(account_manager, 'Unassigned') AS account_manager"],
        holdings="sum(holdings)",
        customers="count(parent_id)",
        arr="sum(arr)",
        arr_at_risk="sum(arr_at_risk)",
        mean_probability="sum(expected_losses) / sum(holdings)",
    )


def _union_with_tag(tables: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    tagged_dfs = (
        with_columns(df, **{tag_column: literal(name)}) for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def consolidate(
    spark: SparkSession,
    data_dir: str,
    output_folder: str,
    results: Sequence[str] = RESULT_TYPES,
    divisions: Mapping[str, str] = DIVISIONS,
    fresh: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite one table per result type with all divisions' rows, unioned by column name and tagged by division.

    ``fresh`` maps source table names to DataFrames that override them.
    """

    def load_source(name: str) -> DataFrame:
        return (
            fresh[name]
            if fresh and name in fresh
            else read_table(spark, data_dir, name)
        )

    consolidated_tables = {
        result: _union_with_tag(
            {
                division: load_source(f"{prefix}_{result}")
                for division, prefix in divisions.items()
            },
            "division",
        )
        for result in results
    }
    return write_bundle(spark, consolidated_tables, output_folder)


def consolidate_division_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    results: Sequence[str] = RESULT_TYPES,
    divisions: Mapping[str, str] = DIVISIONS,
) -> DataFrame:
    """Union the divisions' scores, renewals and contacts into one reporting table each, and return all rows."""
    combined_df = _union_with_tag(
        consolidate(
            spark,
            data_dir,
            resolve_output_folder(spark, output_dir),
            results,
            divisions,
        ),
        "result",
    )
    return select_columns(
        combined_df,
        *(name for name in CONSOLIDATED_COLUMNS if name in combined_df.columns),
    )


def consolidate_contributions_and_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    results: Sequence[str] = ("contributions", "features"),
    divisions: Mapping[str, str] = DIVISIONS,
    as_of: date = AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Build and union the divisions' long-format contribution tables and their feature tables, and return all rows.

    HCM tables are built from the ledger and the stored model, with contributions in probability points.
    Accountancy tables are built from its scores, with contributions in log-odds. Any other division or
    result type is read from the source table PREFIX_RESULT.
    """
    output_folder = resolve_output_folder(spark, output_dir)

    def build_hcm_contributions() -> DataFrame:
        refresh_folder = join_path(output_folder, "hcm_refresh")
        return publish_newest_month(
            spark,
            data_dir,
            refresh_folder,
            as_of,
            DIVISION,
            model_dir or data_dir,
            False,
        )

    def build_hcm_features() -> DataFrame:
        source_df = scoring_source(
            read_table(spark, data_dir, "revenue_ledger"), as_of, DIVISION
        )
        profile_df = read_table(spark, data_dir, "customer_profile")
        columns = (
            *MATRIX_COLUMNS,
            *find_undeclared_columns(profile_df, "customer_profile"),
        )
        return with_columns(
            select_columns(
                full_matrix(source_df, profile_df, DIVISION, columns), *columns
            ),
            row_id=row_id(),
        )

    def build_accountancy_features() -> DataFrame:
        scores_df = read_table(spark, data_dir, "accountancy_scores")
        columns = (
            "row_id",
            TARGET_COLUMN,
            *STUDY_FEATURES,
            *find_undeclared_columns(scores_df, "accountancy_scores"),
        )
        return with_columns(
            select_columns(scores_df, *columns),
            **{name: row_id_part(name) for name in HOLDING_KEY},
        )

    builders = {
        "hcm_contributions": build_hcm_contributions,
        "hcm_features": build_hcm_features,
        "accountancy_contributions": partial(attribution_long_table, spark, data_dir),
        "accountancy_features": build_accountancy_features,
    }
    tables_to_build = [
        name
        for prefix in divisions.values()
        for result in results
        if (name := f"{prefix}_{result}") in builders
    ]
    source_overrides = dict(
        zip(
            tables_to_build,
            run_concurrently(spark, *map(builders.get, tables_to_build)),
        )
    )
    combined_df = _union_with_tag(
        consolidate(
            spark, data_dir, output_folder, results, divisions, source_overrides
        ),
        "result",
    )
    return select_columns(
        combined_df,
        *(name for name in EXPLANATION_COLUMNS if name in combined_df.columns),
    )
