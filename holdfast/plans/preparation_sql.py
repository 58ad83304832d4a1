"""DuckDB reference queries for the preparation jobs."""

from collections.abc import Sequence

from holdfast.columns import (
    FLAG_FEATURES,
    HOLDING_MONTH_KEY,
    LABEL_COLUMNS,
    LIVE_FEATURES,
    NUMERIC_FEATURES,
)
from holdfast.plans.ledger_sql import HOLDING_KEY, HOLDING_KEY_NOT_NULL
from holdfast.plans.preparation import IMPUTED_CATEGORIES, OUTLIER_PRONE_FEATURES
from holdfast.plans.quality_sql import get_column_types

ROW_ID_EXPR = """product_family || '//' || product_group || '//' || parent_id || '//' || child_id || '//'
    || month_start || '//'"""


def unpivot_sql(source: str, features: Sequence[str], id_columns: str) -> str:
    """Return SQL that unpivots features to long format, casting ``value`` to double and preserving nulls."""
    values = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"SELECT {id_columns}, unnest({list(features)}) AS feature, unnest([{values}]) AS value FROM {source}"


def fill_medians_sql(source: str, features: Sequence[str]) -> str:
    """Return SQL that imputes nulls in the given features with their medians."""
    fill_exprs = ", ".join(
        f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}"
        for name in features
    )
    return f"SELECT * REPLACE ({fill_exprs}) FROM {source}"


def mode_filled(name: str) -> str:
    """Return a SQL expression that imputes nulls in an export column with its mode."""
    mode_query = f"SELECT {name} FROM feature_export WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({name}, ({mode_query})) AS {name}"


STUDY_ROWS = f"""
SELECT * FROM feature_export WHERE month_start >= DATE '2019-04-01' AND {HOLDING_KEY_NOT_NULL}
QUALIFY line_no = min(line_no) OVER (PARTITION BY {HOLDING_KEY}, month_start)
"""

_DISTINCT_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', '{data_type}', count(*) FROM (SELECT DISTINCT {name} FROM feature_export)"
    for name, data_type in get_column_types("feature_export")
)

INFER_COLUMN_ROLES = f"""
SELECT column_name, distinct_count,
       CASE WHEN column_name IN ('line_no', 'product_group', 'parent_id', 'child_id', 'month_start') THEN 'id'
            WHEN column_name IN {LABEL_COLUMNS} THEN 'target'
            WHEN column_name IN ('months_since_first', 'first_arr') THEN 'excluded'
            WHEN distinct_count = 2 THEN 'label_encode'
            WHEN column_name IN ('account_manager', 'industry', 'employee_count', 'turnover') THEN 'unused'
            WHEN column_name IN ('company_size', 'nps_class') THEN 'label_encode'
            WHEN kind = 'string' THEN if(distinct_count < 2, 'label_encode', 'one_hot')
            WHEN kind IN ('int', 'bigint', 'double') THEN 'numeric' ELSE 'unused' END AS role,
       role = 'one_hot' AND distinct_count > 5 AS many_values
FROM ({_DISTINCT_COUNTS}) counts(column_name, kind, distinct_count)
"""

DEDUPE_FEATURE_ROWS = f"""
SELECT line_no, {ROW_ID_EXPR} AS row_id, {HOLDING_KEY}, month_start, l12m_credit_notes, any_churn,
       count(*) OVER same_key - 1 AS dropped_rows
FROM feature_export WINDOW same_key AS (PARTITION BY {HOLDING_KEY}, month_start)
QUALIFY line_no = min(line_no) OVER same_key
"""

ONE_HOT_CATEGORIES = """
WITH named AS (
    SELECT line_no, list_sort(list_distinct(
        ['contract_type_' || contract_type, 'product_family_' || product_family, 'sector_' || sector]
    )) AS active_names
    FROM feature_export
), known AS (
    SELECT *, (SELECT coalesce(list(DISTINCT name ORDER BY name), []) FROM (
        SELECT unnest(active_names) AS name FROM named
    )) AS all_names
    FROM named
)
SELECT line_no, [list_contains(active_names, name)::INT FOR name IN all_names] AS indicators, active_names FROM known
"""

ENCODE_ORDERED_CATEGORIES = """
SELECT load_id,
       list_position([band || ' employees' FOR band IN [
           '0-1', '2-10', '11-50', '51-200', '201-500', '501-1,000', '1,001-5,000', '5,001-10,000', '10,001+'
       ]], company_size) AS company_size_code,
       list_position(['Detractor', 'Neutral', 'Promoter'], nps_class) - 1 AS nps_class_code,
       (company_size IS NOT NULL AND company_size_code IS NULL)::INT
           + (nps_class IS NOT NULL AND nps_class_code IS NULL)::INT AS unmapped
FROM customer_profile
"""

IMPUTE_MISSING_VALUES = f"""
SELECT line_no, {", ".join(NUMERIC_FEATURES)}, {", ".join(map(mode_filled, FLAG_FEATURES + IMPUTED_CATEGORIES))}
FROM ({fill_medians_sql("feature_export", NUMERIC_FEATURES)})
"""


def _clip_sql(value_expr: str) -> str:
    return f"""CASE WHEN feature LIKE '%discount%pct%' AND {value_expr} > 1 THEN 1
        WHEN feature LIKE '%delta%usage%pct%' AND {value_expr} < -100 THEN -100
        WHEN feature LIKE '%upsell%' AND {value_expr} < 0 THEN 0 ELSE {value_expr} END"""


def _winsorize_limits_sql(source: str) -> str:
    return f"""
SELECT feature, sorted[k + 1] AS lower_cap, sorted[len(sorted) - k] AS upper_cap
FROM (
    SELECT feature, list(value ORDER BY value) AS sorted, count(*) * CASE
        WHEN feature = 'l3m_tickets_green' THEN 100
        WHEN feature IN ('first_delta_arr_pct', 'l12m_interactions_change') THEN 50
        WHEN feature = 'renewal_lag_months' THEN 10
        WHEN feature IN ('l12m_delta_usage_pct', 'ltm_delta_upsell', 'monthly_delta_arr_pct', 'discount_pct') THEN 5
        END // 1000 AS k
    FROM {source} WHERE value IS NOT NULL GROUP BY feature
)"""


_WINSORIZE_EXPR = "CASE WHEN value < lower_cap THEN lower_cap WHEN value > upper_cap THEN upper_cap ELSE value END"

CLIP_AND_WINSORIZE = f"""
WITH clipped AS (
    SELECT line_no, feature, {_clip_sql("value")} AS value
    FROM ({unpivot_sql("feature_export", OUTLIER_PRONE_FEATURES, "line_no")})
), capped AS (SELECT line_no, feature, {_WINSORIZE_EXPR} AS value FROM clipped LEFT JOIN ({_winsorize_limits_sql("clipped")}) USING (feature))
SELECT line_no, {", ".join(f"max(value) FILTER (feature = '{name}') AS {name}" for name in OUTLIER_PRONE_FEATURES)}
FROM capped GROUP BY line_no
"""

NEWEST_MONTH_HOLDOUT = """
SELECT line_no, month_start, max(month_start) OVER () AS newest_month,
       if(month_start = newest_month, 'newest', 'history') AS dataset,
       month_start BETWEEN DATE '2019-09-01' AND newest_month - INTERVAL 12 MONTH AS in_training_window
FROM feature_export
"""

APPLY_TRAINING_PREPARATION = f"""
WITH lines AS (
    FROM ({unpivot_sql("feature_export", LIVE_FEATURES, "line_no")}) JOIN ({NEWEST_MONTH_HOLDOUT}) USING (line_no)
), fills AS (SELECT feature, median(value) FILTER (in_training_window) AS fill_value FROM lines GROUP BY feature),
clipped AS (SELECT * REPLACE ({_clip_sql("coalesce(value, fill_value)")} AS value) FROM lines JOIN fills USING (feature))
SELECT line_no, feature, {_WINSORIZE_EXPR} AS feature_value, fill_value, lower_cap, upper_cap
FROM clipped LEFT JOIN ({_winsorize_limits_sql("(FROM clipped WHERE in_training_window)")}) USING (feature)
WHERE dataset = 'newest'
"""


def _screen_column_sql(name: str, data_type: str) -> str:
    is_numeric_expr = f"regexp_full_match({name}, ' *-?[0-9]+([.][0-9]+)? *')"
    number_expr = (
        f"if({is_numeric_expr}, try_cast({name} AS DOUBLE), NULL)"
        if data_type == "string"
        else name
    )
    return f"""
SELECT '{name}' AS column_name, count({name}) AS filled_count, filled_count - count(number) AS uncastable_count,
       count(*) FILTER (number <> floor(number)) AS fractional_count,
       CASE WHEN uncastable_count > 0 THEN 'drop_uncastable' WHEN count(DISTINCT number) = 1 THEN 'drop_constant'
            WHEN fractional_count > 0 THEN 'fractional' ELSE 'whole' END AS verdict
FROM (SELECT {name}, {number_expr} AS number FROM feature_export)
"""


SCREEN_COLUMN_TYPES = "UNION ALL".join(
    _screen_column_sql(name, data_type)
    for name, data_type in get_column_types("feature_export")
    if name not in ("line_no", "first_month", *HOLDING_MONTH_KEY, *LABEL_COLUMNS)
)

SPARSE_INDICATORS = """
WITH entries AS (
    UNPIVOT feature_export ON account_manager, child_id, industry, parent_id, product_group
    INTO NAME column_name VALUE entry
), vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY indicator, column_name) - 1 AS place
    FROM (
        SELECT DISTINCT column_name, entry, column_name || '_' || entry AS indicator
        FROM entries WHERE month_start < DATE '2020-02-01'
    )
)
SELECT line_no, (SELECT count(*) FROM vocabulary) AS vector_size,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS active_positions,
       coalesce(list(indicator ORDER BY place) FILTER (place IS NOT NULL), []) AS active_names,
       count(entry) - count(place) AS unseen_values
FROM feature_export LEFT JOIN entries USING (line_no) LEFT JOIN vocabulary USING (column_name, entry) GROUP BY line_no
"""
