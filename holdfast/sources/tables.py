"""Source tables and their declared schemas. Each is stored as NAME.parquet, either a file or a folder of files.

Any function that reads tables from a folder also accepts ``catalog:NAMESPACE`` to read from Spark's catalog instead.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.sql import quoted
from holdfast.sources.storage import join_path, list_names, resolve_output_folder

PARQUET_SUFFIX = ".parquet"
CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    "revenue_ledger": """
        parent_id string, child_id string, product_family string, product_group string, month_start date,
        source_system string, product_division string, division_group string, child_name string,
        arr double, arr_lm double, arr_ly double, arr_vs_lm double, arr_vs_ly double,
        monthly_delta_churn double, monthly_delta_downgrade double, monthly_delta_upsell double,
        monthly_delta_downsell double, monthly_delta_cross_sell double, ltm_delta_upsell double,
        ltm_delta_downsell double, ltm_delta_upsell_ma double, ltm_delta_downsell_ma double,
        monthly_flag_churn int, monthly_flag_downgrade int, monthly_flag_add int, ltm_flag_upsell int,
        ltm_flag_downsell int, product_join_month date, product_last_month date, customer_churn_month date,
        product_lifetime int, extracted_at timestamp""",
    "customer_profile": """
        load_id bigint, parent_id string, month_start date, parent_division string, account_manager string,
        industry string, company_size string, nps_class string, licences double, l3m_tickets double,
        l12m_tickets double, l3m_tickets_green double, l3m_ticket_increase double,
        l12m_ticket_increase_pct double, l12m_days_open double, l12m_sla_violations double,
        l12m_credit_notes double, l12m_interactions double, prev_l12m_interactions double,
        l6m_interactions_change double, l3m_delta_usage_pct double, l12m_delta_usage_pct double,
        discount_pct double, renewal_lag_months double, l12m_avg_nps double, l12m_flag_nps_drop int,
        l12m_flag_escalation int, loaded_at timestamp""",
    "feature_export": """
        line_no bigint, product_family string, product_group string, parent_id string, child_id string,
        month_start date, any_churn int, customer_churn int, product_churn int, first_month date,
        months_since_first int, first_arr double, arr double, arr_ly double, arr_vs_ly double,
        child_arr double, product_count double, first_delta_arr_pct double, monthly_delta_arr_pct double,
        ltm_delta_arr_pct double, ltm_upsell_downsell_pct double, monthly_delta_upsell double,
        ltm_delta_upsell double, monthly_delta_churn double, l24m_nps_change double, monthly_flag_churn int,
        monthly_flag_upsell int, monthly_flag_decrease int, ltm_flag_upsell int, ltm_flag_downsell int,
        ltm_flag_decrease int, account_manager string, industry string, company_size string,
        nps_class string, licences double, l3m_tickets double, l12m_tickets double, l3m_tickets_green double,
        l3m_ticket_increase double, l12m_ticket_increase_pct double, l12m_days_open double,
        l12m_sla_violations double, l12m_credit_notes double, l12m_interactions double,
        l6m_interactions_change double, l3m_delta_usage_pct double, l12m_delta_usage_pct double,
        discount_pct double, renewal_lag_months double, l12m_avg_nps double, l12m_flag_nps_drop int,
        l12m_flag_escalation int, l12m_interactions_change double, product_division string, sector string,
        contract_type string, survey_answered string, employee_count string, turnover string""",
    "export_files": "file_id bigint, folder string, file_name string, modified_at timestamp, content binary",
    "model_trees": """
        tree_id bigint,
        nodes array<struct<feature: string, threshold: double, left_node: int, right_node: int,
                           cover: double, leaf_value: double>>""",
    "calibration_points": "raw_score double, calibrated_score double",
    "model_preparation": "feature string, fill_value double, lower_cap double, upper_cap double",
    "hcm_scores": """
        row_id string, product_family string, product_group string, parent_id string, child_id string,
        month_start date, arr double, raw_probability double, churn_probability double,
        scored_at timestamp""",
    "accountancy_scores": """
        row_id string, test_flag int, any_churn int, churn_probability double, raw_probability double,
        base_log_odds double, ltm_upsell_downsell_pct double, product_count double, arr_vs_ly double,
        monthly_delta_upsell double, l12m_ticket_increase_pct double, l12m_days_open double,
        l6m_interactions_change double, discount_pct double, shap_ltm_upsell_downsell_pct double,
        shap_product_count double, shap_arr_vs_ly double, shap_monthly_delta_upsell double,
        shap_l12m_ticket_increase_pct double, shap_l12m_days_open double,
        shap_l6m_interactions_change double, shap_discount_pct double""",
    "hcm_renewals": """
        renewal_id bigint, product_family string, product_group string, parent_id string, child_id string,
        renewal_date date, renewal_value double, auto_renew boolean""",
    "accountancy_renewals": """
        renewal_id bigint, renewal_date date, parent_id string, child_id string, product_group string,
        price_increase_pct double, renewal_value double""",
    "hcm_contacts": """
        contact_id bigint, parent_id string, contact_name string, email string, is_primary boolean,
        notes string""",
    "accountancy_contacts": """
        contact_id bigint, email string, contact_name string, job_role string, parent_id string""",
}


def get_catalog_namespace(folder: str) -> str | None:
    """Return the SQL-quoted namespace of a ``catalog:`` location, or None for a file system path."""
    return (
        quoted(str(folder).removeprefix(CATALOG_PREFIX))
        if str(folder).startswith(CATALOG_PREFIX)
        else None
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared columns cast to their schema types, followed by any extra columns unchanged.

    Declared columns missing from the files are omitted, so that a job which needs them fails. Passing the
    schema to the reader would silently fill them with nulls.
    """
    namespace = get_catalog_namespace(folder)
    df = (
        spark.table(f"{namespace}.{quoted(name)}")
        if namespace
        else spark.read.parquet(join_path(folder, name + PARQUET_SUFFIX))
    )
    if name not in SCHEMAS:
        return df
    declared_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(SCHEMAS[name])
    ]
    if df.dtypes == declared_dtypes:
        return df
    casts = [
        f"CAST({column} AS {dtype})"
        for column, dtype in declared_dtypes
        if column in df.columns
    ]
    return df.selectExpr(*casts, *map(quoted, find_undeclared_columns(df, name)))


def find_undeclared_columns(rows: DataFrame, table: str) -> list[str]:
    """Return the columns that are not in the source table's declared schema."""
    declared_columns = StructType.fromDDL(SCHEMAS[table]).names
    return [name for name in rows.columns if name not in declared_columns]


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a Parquet table in the folder, and return a DataFrame that reads it."""
    path = join_path(folder, name + PARQUET_SUFFIX)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, folder: str, name: str, column: str, days: Sequence[date]
) -> DataFrame:
    """Overwrite a table's date partitions for ``days`` with ``rows``, and return the full table."""
    spark = rows.sparkSession
    path = join_path(folder, name + PARQUET_SUFFIX)
    rows = materialize(rows)
    rows.hint("rebalance", column).write.option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, "overwrite", column)
    # Dynamic overwrite only replaces partitions that receive rows, so truncate the other requested ones explicitly.
    existing_partitions = list_names(spark, path)
    for day in set(days) - {day for (day,) in rows.select(column).distinct().collect()}:
        if (partition := f"{column}={day}") in existing_partitions:
            rows.drop(column).limit(0).write.parquet(
                join_path(path, partition), "overwrite"
            )
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table in the shared folder. Later scans benefit from column pruning."""
    return write_table(rows, resolve_output_folder(rows.sparkSession), "rows")


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables in a folder, excluding staging tables."""
    if namespace := get_catalog_namespace(folder):
        tables = spark.catalog.listTables(namespace)
        return sorted(
            table.name
            for table in tables
            if not table.isTemporary and not table.name.startswith("_")
        )
    return [
        name.removesuffix(PARQUET_SUFFIX)
        for name in list_names(spark, folder)
        if name.endswith(PARQUET_SUFFIX)
    ]
