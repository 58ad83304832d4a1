"""DuckDB reference queries for the scoring and attribution jobs."""

from holdfast.columns import LIVE_FEATURES, STUDY_FEATURES


def tree_paths_sql(source: str) -> str:
    """Build SQL that traverses each stored tree per row, returning the ``path`` of node positions and ``leaf_value``."""
    feature_exprs = ", ".join(f"{feature}::DOUBLE" for feature in LIVE_FEATURES)
    return f"""
WITH RECURSIVE node AS (
    SELECT tree_id, generate_subscripts(nodes, 1)::INT - 1 AS position, unnest(nodes, recursive := true)
    FROM model_trees
), walk AS (
    SELECT line_no, [{feature_exprs}] AS features, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id,
           0 AS position, []::INT[] AS path
    FROM {source}
    UNION ALL
    SELECT line_no, features, tree_id,
           if(features[list_position({list(LIVE_FEATURES)}, feature)] > threshold, right_node, left_node),
           list_append(path, position)
    FROM walk JOIN node USING (tree_id, position) WHERE feature IS NOT NULL
)
SELECT line_no, tree_id, list_append(path, position) AS path, leaf_value
FROM walk JOIN node USING (tree_id, position) WHERE feature IS NULL
"""


def stored_model_scores_sql(source: str) -> str:
    """Build SQL that computes each row's margin, raw score and calibrated score using the stored model."""
    return f"""
WITH scores AS (
    SELECT line_no, sum(leaf_value ORDER BY tree_id) AS margin, 1 / (1 + exp(-margin)) AS raw_probability
    FROM ({tree_paths_sql(source)}) GROUP BY line_no
), segments AS (
    SELECT raw_score AS x, calibrated_score AS y,
           coalesce((lead(y) OVER (ORDER BY x) - y) / (lead(x) OVER (ORDER BY x) - x), 0) AS slope
    FROM calibration_points
    UNION ALL SELECT -1, arg_min(calibrated_score, raw_score), 0 FROM calibration_points
)
SELECT line_no, margin, raw_probability, y + slope * (raw_probability - x) AS churn_probability
FROM scores ASOF JOIN segments ON raw_probability >= x
"""


SCORE_WITH_STORED_MODEL = f"SELECT *, (margin > 0)::INT AS predicted_churn FROM ({stored_model_scores_sql('feature_export')})"

_SHAP_ARRAY_EXPR = f"[{', '.join(f'shap_{feature}' for feature in STUDY_FEATURES)}]"

_UNPIVOTED_CONTRIBUTIONS = f"""(
    SELECT *, string_split(row_id, '//') AS pieces, list_sum({_SHAP_ARRAY_EXPR}) AS total,
           unnest({list(STUDY_FEATURES)}) AS feature, unnest([{", ".join(STUDY_FEATURES)}]) AS feature_value,
           unnest({_SHAP_ARRAY_EXPR}) AS shap_value
    FROM accountancy_scores
)"""

RESCALE_ATTRIBUTIONS = f"""
SELECT row_id, feature, 1 / (1 + exp(-base_log_odds)) AS expected_value,
       part * (churn_probability - expected_value) + 0 AS shap_calibrated,
       part * (raw_probability - expected_value) * churn_probability / nullif(raw_probability, 0) + 0 AS shap_via_raw
FROM (SELECT *, if(abs(total) > 1e-9, shap_value / total, NULL) AS part FROM {_UNPIVOTED_CONTRIBUTIONS})
"""

ATTRIBUTION_LONG_TABLE = f"""
SELECT row_id, nullif(pieces[1], '') AS product_family, nullif(pieces[2], '') AS product_group,
       nullif(pieces[3], '') AS parent_id, nullif(pieces[4], '') AS child_id, nullif(pieces[5], '') AS month_text,
       feature, replace(feature, '_', ' ') AS feature_label, feature_value, shap_value,
       abs(shap_value) AS abs_shap_value, churn_probability, test_flag
FROM {_UNPIVOTED_CONTRIBUTIONS}
"""

ATTRIBUTION_PERIOD_COMPARISON = f"""
SELECT feature, replace(feature, '_', ' ') AS feature_label,
       avg(shap_value) FILTER (earlier) AS development_mean,
       avg(abs(shap_value)) FILTER (earlier) AS development_mean_abs,
       avg(shap_value) FILTER (NOT earlier) AS recent_mean, avg(abs(shap_value)) FILTER (NOT earlier) AS recent_mean_abs
FROM (
    SELECT *, if(try_cast(pieces[5] AS DATE)::VARCHAR = pieces[5] AND len(pieces[5]) = 10,
                 pieces[5] < '2020-02-01', NULL) AS earlier
    FROM {_UNPIVOTED_CONTRIBUTIONS}
) GROUP BY feature
"""

TOP_CHURN_DRIVERS = f"""
SELECT parent_id, row_number() OVER (PARTITION BY parent_id ORDER BY round(mean_shap, 9) DESC, feature)::INT
           AS driver_rank, feature, mean_shap, row_count
FROM (
    SELECT pieces[3] AS parent_id, feature, avg(shap_value) AS mean_shap, count(shap_value) AS row_count
    FROM {_UNPIVOTED_CONTRIBUTIONS} WHERE pieces[3] <> '' GROUP BY ALL
)
WHERE mean_shap > 1e-9 QUALIFY driver_rank <= 3
"""
