"""Jobs that publish named tables for downstream jobs, either through the catalog or after key validation."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import HOLDING_KEY, HOLDING_MONTH_KEY, TARGET_COLUMN
from holdfast.functions.sql import all_not_null, literal
from holdfast.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    last_per_key,
    select_columns,
    create_small_df,
)
from holdfast.operators.splits import newest_month
from holdfast.settings import AS_OF
from holdfast.sources.catalog import Catalog
from holdfast.sources.checked import validate_and_publish, read_published
from holdfast.sources.storage import resolve_output_folder
from holdfast.sources.tables import materialize, read_table

# Limit bucket size because a single task sorts each bucket on write and aggregates it on read.
MAX_ROWS_PER_BUCKET = 500_000
MIN_BUCKETS = 8
# Spark's default limit.
MAX_BUCKETS = 100_000

_PUBLISH_RESULT_SCHEMA = """offer_no int, row_count bigint, churn_rows bigint, null_key_rows bigint, surplus_rows bigint,
    published boolean, live_rows bigint, live_month date"""


def compute_bucket_count(row_count: int) -> int:
    """Return the bucket count needed to stay within ``MAX_ROWS_PER_BUCKET``, clamped to the allowed range."""
    return min(
        max(math.ceil(row_count / MAX_ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS
    )


def build_holding_overview(
    ledger_df: DataFrame, scores_df: DataFrame, renewals_df: DataFrame, as_of: date
) -> DataFrame:
    """Return each ledger holding's latest month and revenue, churn score and next renewal date.

    ``scores_df`` must have one row per holding. All aggregations and joins are keyed by holding, so inputs
    bucketed by the holding key need no shuffle.
    """
    monthly_df = aggregate(
        ledger_df.where(all_not_null(HOLDING_KEY)), HOLDING_MONTH_KEY, arr="sum(arr)"
    )
    latest_df = aggregate(
        monthly_df,
        HOLDING_KEY,
        last_month="max(month_start)",
        arr="max_by(arr, month_start)",
    )
    churn_df = scores_df.selectExpr(
        *HOLDING_KEY, "month_start AS score_month", "churn_probability"
    )
    next_renewal_df = aggregate(
        renewals_df.where(f"renewal_date >= {literal(as_of)}"),
        HOLDING_KEY,
        next_renewal="min(renewal_date)",
    )
    return latest_df.join(churn_df.hint("merge"), list(HOLDING_KEY), "left").join(
        next_renewal_df.hint("merge"), list(HOLDING_KEY), "left"
    )


def publish_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    namespace: str = "churn",
    as_of: date = AS_OF,
) -> DataFrame:
    """Save revenue, scores and renewals as catalog tables, and publish a holding overview built from them.

    Writes ``ledger``, ``renewals`` and ``scores`` to the namespace, bucketed by holding with a bucket count based on
    the ledger's size. ``scores`` is first written with the earliest scoring run, then overwritten with each holding's
    latest score. The overview is saved as ``holdings`` and returned with a column listing the catalog's table names.
    """
    catalog = Catalog(spark, namespace, resolve_output_folder(spark, output_dir))
    ledger_df = read_table(spark, data_dir, "revenue_ledger")
    bucket_spec = {
        "keys": HOLDING_KEY,
        "buckets": compute_bucket_count(ledger_df.count()),
    }
    catalog.save(ledger_df, "ledger", **bucket_spec)
    catalog.save(read_table(spark, data_dir, "hcm_renewals"), "renewals", **bucket_spec)

    scores_df = read_table(spark, data_dir, "hcm_scores")
    catalog.save(
        scores_df.where(
            scores_df["scored_at"] == scores_df.selectExpr("min(scored_at)").scalar()
        ),
        "scores",
        **bucket_spec,
    )
    catalog.save(
        select_columns(
            last_per_key(scores_df, HOLDING_KEY, ["month_start", "scored_at"]),
            *scores_df.columns,
        ),
        "scores",
        **bucket_spec,
    )

    catalog.save(
        build_holding_overview(
            *map(catalog.load, ("ledger", "scores", "renewals")), as_of
        ),
        "holdings",
    )
    table_names_sql = ", ".join(map(literal, catalog.names()))
    return with_columns(
        catalog.load("holdings"), listed_tables=f"array({table_names_sql})"
    )


def publish_checked_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the keys of three candidate feature matrices, publishing each one that passes as ``matrix``.

    The candidates are the clean rows before the latest month, the raw export, and all clean rows. Cleaning drops null
    keys and keeps the first row per holding and month. Returns each candidate's counts, collected during the write,
    with the row count and latest month of the published table after that attempt.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    export_df = read_table(spark, data_dir, "feature_export")
    clean_df = first_per_key(
        export_df.where(all_not_null(HOLDING_MONTH_KEY)), HOLDING_MONTH_KEY, ["line_no"]
    )
    clean_df = materialize(select_columns(clean_df, *export_df.columns))
    records = []
    for attempt, candidate_df in enumerate(
        [
            clean_df.where(f"month_start < {literal(newest_month(export_df))}"),
            export_df,
            clean_df,
        ],
        1,
    ):
        result = validate_and_publish(
            candidate_df,
            output_folder,
            "matrix",
            HOLDING_MONTH_KEY,
            churn_rows=f"{TARGET_COLUMN} = 1",
        )
        published_df = read_published(spark, output_folder, "matrix")
        row_count, latest_month = (
            (0, None)
            if published_df is None
            else published_df.selectExpr("count(*)", "max(month_start)").first()
        )
        publish_status = {
            "published": result.published,
            "live_rows": row_count,
            "live_month": latest_month,
        }
        records.append({"offer_no": attempt} | result.counts | publish_status)
    return create_small_df(spark, records, _PUBLISH_RESULT_SCHEMA)
