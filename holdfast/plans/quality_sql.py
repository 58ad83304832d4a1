"""DuckDB reference queries for the exact data quality checks."""

from holdfast.plans.ledger_sql import HOLDING_KEY
from holdfast.sources.tables import SCHEMAS


def get_column_types(table: str) -> list[list[str]]:
    """Return the name and data type of each column of a source table with a flat schema."""
    return [column.split() for column in SCHEMAS[table].split(",")]


def _grain_check_sql(table: str, key_columns: str) -> str:
    any_null = " OR ".join(f"{column} IS NULL" for column in key_columns.split(", "))
    return f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (n > 1) AS repeated_keys, row_count - key_count AS surplus_rows,
       coalesce(max(n), 0) AS max_rows_per_key,
       (SELECT count(*) FROM {table} WHERE {any_null}) AS null_key_rows
FROM (SELECT count(*) AS n FROM {table} GROUP BY {key_columns})
"""


SOURCE_GRAIN_CHECKS = "UNION ALL".join(
    [
        _grain_check_sql("revenue_ledger", f"{HOLDING_KEY}, month_start"),
        _grain_check_sql("customer_profile", "parent_id, month_start"),
        _grain_check_sql("feature_export", f"{HOLDING_KEY}, month_start"),
    ]
)

LEDGER_DUPLICATE_ROWS = f"""
SELECT {HOLDING_KEY}, month_start, source_system, arr, extracted_at::TIMESTAMP AS extracted_at,
       count(*) OVER same_key AS key_rows, count(DISTINCT source_system) OVER same_key AS key_systems,
       count(*) OVER (PARTITION BY {", ".join(column for column, _ in get_column_types("revenue_ledger"))}) AS copies
FROM revenue_ledger WINDOW same_key AS (PARTITION BY {HOLDING_KEY}, month_start)
QUALIFY key_rows > 1
"""

PARENT_COVERAGE_CHECK = """
WITH ledger AS (
    SELECT parent_id, month_start, count(*) AS l FROM revenue_ledger WHERE parent_id IS NOT NULL GROUP BY ALL
), profile AS (
    SELECT parent_id, month_start, count(*) AS p FROM customer_profile WHERE parent_id IS NOT NULL GROUP BY ALL
)
SELECT parent_id,
       CASE WHEN count(l) = 0 THEN 'profile' WHEN count(p) = 0 THEN 'ledger' ELSE 'both' END AS found_in,
       coalesce(sum(l), 0)::BIGINT AS ledger_rows, coalesce(sum(p), 0)::BIGINT AS profile_rows,
       count(*) FILTER (p IS NULL) AS ledger_only_months, count(*) FILTER (l IS NULL) AS profile_only_months,
       count(l + p) AS shared_months
FROM ledger FULL JOIN profile USING (parent_id, month_start) GROUP BY parent_id
"""


def _profile(column: str, data_type: str) -> str:
    numeric_expr = (
        f"{column}::DOUBLE" if data_type in ("int", "double") else "NULL::DOUBLE"
    )
    date_expr = {
        "date": column,
        "timestamp": f"make_timestamp(epoch_us({column}))::DATE",
    }.get(data_type, "NULL::DATE")
    valid_date_filter = f"FILTER ({date_expr} > DATE '1900-01-01')"
    valid_date_ratio = (
        f"count(*) {valid_date_filter} / nullif(count(*), 0)"
        if data_type in ("date", "timestamp")
        else "NULL::DOUBLE"
    )
    return f"""
SELECT '{column}' AS column_name, '{data_type}' AS column_type, count(*) - count({column}) AS null_count,
       null_count / nullif(count(*), 0) AS null_share, count(DISTINCT {column}) AS distinct_count,
       min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, sum({numeric_expr}) AS sum_value,
       {valid_date_ratio} AS real_date_share, min({date_expr}) {valid_date_filter} AS min_real_date, max({date_expr}) {valid_date_filter} AS max_real_date
FROM revenue_ledger
"""


COLUMN_PROFILE = "UNION ALL".join(
    _profile(column, data_type)
    for column, data_type in get_column_types("revenue_ledger")
)
