"""File output jobs: CSV exports, versioned results, cached extracts and table previews."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import HOLDING_MONTH_KEY, TARGET_COLUMN
from holdfast.functions.dates import to_utc_date
from holdfast.functions.sql import literal, literal_list
from holdfast.operators.frames import aggregate, collect_bounded, select_columns
from holdfast.settings import AS_OF
from holdfast.sources.csv_files import read_csv, read_export, write_export
from holdfast.sources.exports import summarize_versions
from holdfast.sources.extracts import get_or_load_extract
from holdfast.sources.storage import join_path, list_names, resolve_output_folder
from holdfast.sources.tables import list_tables, read_table
from holdfast.sources.versions import publish_csv, write_bundle

# Each run costs a directory and several Spark jobs. A count far above this means scored_at does not identify runs.
MAX_RUNS = 10_000

# (division, refresh) pairs. The cache is keyed by extract name only, so the second request still
# returns the first request's division, and the fourth returns the third's.
EXTRACT_REQUESTS = (
    ("HCM", False),
    ("Schools", False),
    ("Schools", True),
    ("HCM", False),
)
DIVISION_EXTRACT_SQL = "SELECT * FROM {ledger} WHERE product_division = :division"

PREVIEWED_TABLES = (
    "revenue_ledger",
    "customer_profile",
    "feature_export",
    "hcm_scores",
    "accountancy_scores",
    "hcm_renewals",
    "accountancy_renewals",
    "hcm_contacts",
    "accountancy_contacts",
)


def write_feature_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full feature export to ``feature_matrix`` as Latin-1 CSV, then read back its main columns."""
    path = join_path(resolve_output_folder(spark, output_dir), "feature_matrix")
    export_df = read_table(spark, data_dir, "feature_export")
    write_export(export_df, path)
    string_columns = (
        "account_manager",
        "company_size",
        "sector",
        "employee_count",
        "turnover",
    )
    numeric_columns = (
        "arr",
        "discount_pct",
        "l24m_nps_change",
        "l12m_flag_escalation",
        TARGET_COLUMN,
    )
    round_trip_df = read_export(spark, path, export_df.schema)
    return select_columns(
        round_trip_df, "line_no", *HOLDING_MONTH_KEY, *string_columns, *numeric_columns
    )


def next_output_versions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest version of each output on the shared drive and the dated file name of its next version."""
    return summarize_versions(read_table(spark, data_dir, "export_files"), as_of)


def publish_versioned_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each scoring run chronologically, both as a new version of ``scores`` and under the unversioned name.

    Returns the rows of every output in the directory after publishing, tagged with their ``output_name``.
    """
    folder = resolve_output_folder(spark, output_dir)
    scores_df = read_table(spark, data_dir, "hcm_scores")
    # Partition the scores by run once, so that publishing a run reads only its own partition.
    staging_dir = resolve_output_folder(spark)
    scores_df.selectExpr("*", "unix_micros(scored_at) AS run").write.partitionBy(
        "run"
    ).parquet(staging_dir)
    runs_df = scores_df.selectExpr(
        "unix_micros(scored_at) AS run", f"{to_utc_date('scored_at')} AS day"
    ).distinct()
    for run_id, run_date in sorted(collect_bounded(runs_df, MAX_RUNS, "scoring runs")):
        publish_csv(
            spark.read.schema(scores_df.schema).parquet(
                join_path(staging_dir, f"run={run_id}")
            ),
            folder,
            "scores",
            run_date,
        )

    def select_output(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr(
            f"{literal(name)} AS output_name",
            "row_id",
            "month_start",
            "arr",
            "churn_probability",
        )

    output_dfs = (
        select_output(read_csv(spark, folder, name, scores_df.schema), name)
        for name in list_names(spark, folder)
    )
    return reduce(
        DataFrame.union, output_dfs, select_output(scores_df.where("false"), "")
    )


def cached_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests: Sequence[tuple[str, bool]] = EXTRACT_REQUESTS,
) -> DataFrame:
    """Serve a series of requests for a division's ledger rows through the cached extract ``division_ledger``.

    Returns the origin (source or cached copy), row count and total ARR per request and month.
    """
    folder = resolve_output_folder(spark, output_dir)

    def load_division(division: str) -> DataFrame:
        ledger_df = read_table(spark, data_dir, "revenue_ledger")
        return spark.sql(
            DIVISION_EXTRACT_SQL, args={"division": division}, ledger=ledger_df
        )

    result_dfs = []
    for request_no, (division, refresh) in enumerate(requests, start=1):
        extract_df, origin = get_or_load_extract(
            spark, folder, "division_ledger", partial(load_division, division), refresh
        )
        result_dfs.append(
            extract_df.selectExpr(
                "*", f"{request_no} AS request_no", f"'{origin}' AS served_from"
            )
        )
    group_keys = ["request_no", "month_start", "served_from", "product_division"]
    return aggregate(
        reduce(DataFrame.union, result_dfs),
        group_keys,
        row_count="count(*)",
        arr="sum(arr)",
    )


def table_previews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = PREVIEWED_TABLES,
    rows: int = 1000,
) -> DataFrame:
    """Save the first rows of each selected table to the ``previews`` bundle; return their columns and row counts."""
    selected_tables = [name for name in list_tables(spark, data_dir) if name in tables]
    if not selected_tables:
        raise FileNotFoundError(
            f"{data_dir} holds none of the tables {', '.join(tables)}"
        )
    previews = {
        name: read_table(spark, data_dir, name).limit(rows) for name in selected_tables
    }
    saved_previews = write_bundle(
        spark, previews, join_path(resolve_output_folder(spark, output_dir), "previews")
    )
    summary_dfs = (
        preview_df.selectExpr(
            f"{literal(name)} AS table_name",
            f"array({literal_list(preview_df.columns)}) AS column_names",
            "count(*) AS preview_rows",
        )
        for name, preview_df in saved_previews.items()
    )
    return reduce(DataFrame.union, summary_dfs)
