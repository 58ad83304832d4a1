"""DuckDB reference queries for the statistics jobs.

SQL has no distribution functions, so queries whose names end in STATISTICS omit p-values.
"""

from itertools import combinations

from holdfast.columns import (
    CATEGORICAL_FEATURES,
    FLAG_FEATURES,
    LABEL_COLUMNS,
    NUMERIC_FEATURES,
)
from holdfast.plans.preparation_sql import unpivot_sql, fill_medians_sql, mode_filled

_UNPIVOTED_TARGETS = f"(SELECT *, unnest({list(LABEL_COLUMNS)}) AS target, unnest([{', '.join(LABEL_COLUMNS)}]) AS y FROM feature_export)"

_LAST_ROW_PER_PARENT_FILTER = "WHERE parent_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY parent_id)"

_CUSTOMERS = f"""(
    SELECT * REPLACE ({", ".join(map(mode_filled, FLAG_FEATURES))}), 'any_churn' AS target, any_churn AS y
    FROM ({fill_medians_sql("feature_export", NUMERIC_FEATURES)}) {_LAST_ROW_PER_PARENT_FILTER}
)"""


def _chi2_sql(source: str) -> str:
    return f"""
SELECT target, feature, n AS row_count,
       pow(o1 - e1, 2) / nullif(e1, 0) + pow(o0 - e0, 2) / nullif(e0, 0) AS chi2_score
FROM (
    SELECT target, feature, count(value) AS n, sum(value * y) AS o1, sum(value * (1 - y)) AS o0,
           sum(value) * count(value) FILTER (y = 1) / n AS e1, sum(value) * count(value) FILTER (y = 0) / n AS e0
    FROM ({unpivot_sql(source, FLAG_FEATURES, "target, y")}) GROUP BY target, feature
)"""


def _anova_sql(source: str) -> str:
    return f"""
SELECT target, feature, count(value) AS row_count,
       avg(value) FILTER (y = 0) AS mean_retained, avg(value) FILTER (y = 1) AS mean_churned,
       CASE WHEN bool_or(varies) AND mean_retained + mean_churned IS NOT NULL
            THEN sum(pow(class_mean - mean, 2)) FILTER (value IS NOT NULL)
                 / (sum(pow(value - class_mean, 2)) / (row_count - 2)) END AS f_score
FROM (
    SELECT *, avg(value) OVER class AS class_mean, min(value) OVER class < max(value) OVER class AS varies,
           avg(value) OVER (PARTITION BY target, feature) AS mean
    FROM ({unpivot_sql(source, NUMERIC_FEATURES, "target, y")}) WINDOW class AS (PARTITION BY target, feature, y)
) GROUP BY target, feature"""


CHI2_TARGET_STATISTICS = _chi2_sql(_UNPIVOTED_TARGETS)

ANOVA_TARGET_STATISTICS = _anova_sql(_UNPIVOTED_TARGETS)

FEATURE_TEST_STATISTICS = f"""
WITH customers AS MATERIALIZED {_CUSTOMERS}
SELECT feature, 'ANOVA' AS test_name, f_score AS test_score FROM ({_anova_sql("customers")})
UNION ALL SELECT feature, 'Chi2', chi2_score FROM ({_chi2_sql("customers")})
"""


def _contingency_sql(source: str, features: tuple[str, ...]) -> str:
    cell_counts_sql = " UNION ALL ".join(
        f"SELECT '{a}', '{b}', {a}::VARCHAR, {b}::VARCHAR, count(*) FROM {source} GROUP BY {a}, {b}"
        for a, b in combinations(sorted(features), 2)
    )
    return f"""
WITH cells AS (
    FROM ({cell_counts_sql}) counted(feature_a, feature_b, value_a, value_b, n) WHERE value_a IS NOT NULL AND value_b IS NOT NULL
)
SELECT feature_a, feature_b, value_a, value_b, coalesce(n, 0) AS observed, n_a * n_b / total AS expected
FROM (SELECT feature_a, feature_b, sum(n) AS total FROM cells GROUP BY ALL)
JOIN (SELECT feature_a, feature_b, value_a, sum(n) AS n_a FROM cells GROUP BY ALL) USING (feature_a, feature_b)
JOIN (SELECT feature_a, feature_b, value_b, sum(n) AS n_b FROM cells GROUP BY ALL) USING (feature_a, feature_b)
LEFT JOIN cells USING (feature_a, feature_b, value_a, value_b)
"""


def _cramers_v_sql(source: str, features: tuple[str, ...]) -> str:
    return f"""
WITH tables AS (
    SELECT feature_a, feature_b, sum(observed)::BIGINT AS n, count(DISTINCT value_a) AS r, count(DISTINCT value_b) AS k,
           CASE WHEN r = 2 AND k = 2 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
                WHEN r > 1 AND k > 1 THEN sum(pow(observed - expected, 2) / expected) END AS chi2_score
    FROM ({_contingency_sql(source, features)}) GROUP BY feature_a, feature_b
)
SELECT feature_a, feature_b, coalesce(n, 0) AS row_count, chi2_score,
       CASE WHEN chi2_score IS NOT NULL THEN sqrt(greatest(0, chi2_score / n - (r - 1) * (k - 1) / (n - 1))
           / nullif(least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1)) - 1, 0)) END AS cramers_v
FROM (VALUES {", ".join(map(str, combinations(sorted(features), 2)))}) pairs(feature_a, feature_b)
LEFT JOIN tables USING (feature_a, feature_b)
"""


CONTINGENCY_TABLES = _contingency_sql(
    "feature_export", FLAG_FEATURES + CATEGORICAL_FEATURES
)

CRAMERS_V_PAIRS = _cramers_v_sql("feature_export", FLAG_FEATURES + CATEGORICAL_FEATURES)


def _correlations_sql(
    source: str, left_features: tuple[str, ...], right_features: tuple[str, ...]
) -> str:
    return f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS row_count,
       CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
             AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
            THEN least(abs(corr(a.value, b.value)), 1) END AS correlation
FROM ({unpivot_sql(source, left_features, "line_no")}) a JOIN ({unpivot_sql(source, right_features, "line_no")}) b USING (line_no)
GROUP BY a.feature, b.feature
"""


PEARSON_PAIRS = _correlations_sql("feature_export", NUMERIC_FEATURES, NUMERIC_FEATURES)

POINT_BISERIAL_PAIRS = f"""
SELECT feature_a AS flag, feature_b AS measure, row_count, correlation
FROM ({_correlations_sql("feature_export", FLAG_FEATURES, NUMERIC_FEATURES)})
"""

CROSS_CORRELATION_TABLE = f"""
WITH customers AS MATERIALIZED {_CUSTOMERS}, flag_pairs AS ({_cramers_v_sql("customers", FLAG_FEATURES)})
SELECT *, feature_a <> feature_b AND correlation >= 0.5 AS is_high FROM (
    SELECT feature_a, feature_b,
           if(feature_a IN {FLAG_FEATURES} OR feature_b IN {FLAG_FEATURES}, 'point_biserial', 'pearson') AS test_name, correlation
    FROM ({_correlations_sql("customers", NUMERIC_FEATURES + FLAG_FEATURES, NUMERIC_FEATURES + FLAG_FEATURES)})
    WHERE feature_a NOT IN {FLAG_FEATURES} OR feature_b NOT IN {FLAG_FEATURES}
    UNION ALL SELECT feature_a, feature_b, 'cramers_v', cramers_v FROM flag_pairs
    UNION ALL SELECT feature_b, feature_a, 'cramers_v', cramers_v FROM flag_pairs
) WHERE correlation IS NOT NULL
"""

PAIR_STATISTICS = f"""
WITH customers AS MATERIALIZED (FROM feature_export {_LAST_ROW_PER_PARENT_FILTER})
SELECT feature_a, feature_b,
       ['pearson', 'anova', 'chi2'][1 + (feature_a IN {FLAG_FEATURES})::INT + (feature_b IN {FLAG_FEATURES})::INT] AS test_name,
       pairs.row_count, correlation, chi2_score
FROM ({_correlations_sql("customers", NUMERIC_FEATURES + FLAG_FEATURES, NUMERIC_FEATURES + FLAG_FEATURES)}) pairs
LEFT JOIN ({_cramers_v_sql("customers", FLAG_FEATURES)}) USING (feature_a, feature_b)
WHERE feature_a < feature_b
"""
