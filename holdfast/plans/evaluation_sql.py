"""DuckDB reference queries for the evaluation jobs."""

from holdfast.columns import LIVE_FEATURES
from holdfast.plans.ledger_sql import FIRST_CHURN_MONTHS, HOLDING_KEY
from holdfast.plans.scoring_sql import stored_model_scores_sql, tree_paths_sql

_DATASET_EXPR = "CASE test_flag WHEN 0 THEN 'train' WHEN 1 THEN 'test' ELSE 'unknown' END AS dataset"

_UNPIVOTED_SCORES = f"""(
    FROM (
        SELECT *, {_DATASET_EXPR}, unnest(['raw', 'calibrated']) AS score_name,
               unnest([raw_probability, churn_probability]) AS score
        FROM accountancy_scores
    ) WHERE score IS NOT NULL
)"""

LATEST_SCORES = "(FROM hcm_scores QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC) = 1)"


def rank_auc_sql(source: str, keys: str) -> str:
    """Return SQL for the AUC of ``score`` per key, using the rank sum of the positives with tied ranks averaged."""
    return f"""
SELECT {keys}, count(*) FILTER (any_churn = 1) AS positives, count(*) FILTER (any_churn = 0) AS negatives,
       (sum(mean_rank * any_churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
              + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank
    FROM {source} WHERE any_churn IS NOT NULL
) GROUP BY {keys}
"""


HARD_LABEL_AUC = f"""
SELECT {_DATASET_EXPR},
       count(*) FILTER (raw_probability > 0.5 AND any_churn = 1) AS true_positives,
       count(*) FILTER (raw_probability > 0.5 AND any_churn = 0) AS false_positives,
       count(*) FILTER (raw_probability <= 0.5 AND any_churn = 0) AS true_negatives,
       count(*) FILTER (raw_probability <= 0.5 AND any_churn = 1) AS false_negatives,
       (true_positives / nullif(true_positives + false_negatives, 0)
           + true_negatives / nullif(true_negatives + false_positives, 0)) / 2 AS auc
FROM accountancy_scores WHERE any_churn IS NOT NULL AND raw_probability IS NOT NULL GROUP BY dataset
"""

PROBABILITY_AUC = rank_auc_sql(_UNPIVOTED_SCORES, "dataset, score_name")

PROBABILITY_DISTRIBUTION = f"""
SELECT string_split(row_id, '//')[1] AS product_family, dataset, score_name,
       least(floor(10 * score), 9)::INT AS score_bin, count(*) AS row_count, count(any_churn) AS labelled_rows,
       avg(score) AS mean_score, avg(any_churn) AS churn_rate
FROM {_UNPIVOTED_SCORES} GROUP BY ALL
"""

LEARNING_CURVE = f"""
WITH staged AS MATERIALIZED (
    SELECT any_churn, (count(*) OVER so_far)::INT AS tree_count,
           list_reduce(list(leaf_value) OVER so_far, lambda total, step: total + step) AS score
    FROM ({tree_paths_sql("feature_export")}) JOIN feature_export USING (line_no)
    WINDOW so_far AS (PARTITION BY line_no ORDER BY tree_id)
), losses AS (
    SELECT tree_count, sum(if(any_churn = 1, -12 * ln(p), -ln(1 - p))) / sum(if(any_churn = 1, 12, 1)) AS log_loss
    FROM (SELECT *, 1 / (1 + exp(-score)) AS p FROM staged) GROUP BY tree_count
)
SELECT tree_count, log_loss, auc, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, tree_count) = 1 AS is_best
FROM losses JOIN ({rank_auc_sql("staged", "tree_count")}) USING (tree_count)
"""

MODEL_FEATURE_IMPORTANCE = f"""
WITH visits AS MATERIALIZED (
    SELECT tree_id, position, count(*) AS n, avg(leaf_value) AS mean
    FROM (SELECT tree_id, unnest(path) AS position, leaf_value FROM ({tree_paths_sql("feature_export")})) GROUP BY ALL
), changes AS (
    SELECT feature, coalesce(l.n * r.n / (l.n + r.n) * pow(l.mean - r.mean, 2), 0) AS change
    FROM (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees) split
    LEFT JOIN visits l ON l.tree_id = split.tree_id AND l.position = left_node
    LEFT JOIN visits r ON r.tree_id = split.tree_id AND r.position = right_node
)
SELECT *, row_number() OVER (ORDER BY importance DESC, feature)::INT AS importance_rank FROM (
    SELECT feature, count(change) AS split_count,
           coalesce(100 * sum(change) / nullif(sum(sum(change)) OVER (), 0), 0) AS importance
    FROM (SELECT unnest({list(LIVE_FEATURES)}) AS feature) LEFT JOIN changes USING (feature) GROUP BY feature
)
"""

_SCORES_BY_PERIOD = f"""(
    SELECT unnest([strftime(month_start, '%Y-%m'), 'all']) AS period, any_churn, raw_probability AS score
    FROM ({stored_model_scores_sql("feature_export")}) JOIN feature_export USING (line_no)
)"""

# Exact reference values for the estimates from approx_probability_auc.
EXACT_AUC_BY_PERIOD = rank_auc_sql(_SCORES_BY_PERIOD, "period")

BACKTEST_PUBLISHED_SCORES = f"""
WITH outcomes AS (
    SELECT month_start, churn_probability AS score, date_diff('month', month_start, first_any_churn) AS months_ahead,
           coalesce(months_ahead BETWEEN 3 AND 12, false)::INT AS any_churn
    FROM {LATEST_SCORES} LEFT JOIN ({FIRST_CHURN_MONTHS}) USING ({HOLDING_KEY})
    WHERE churn_probability IS NOT NULL AND (months_ahead BETWEEN 0 AND 2) IS NOT TRUE
      AND date_diff('month', month_start, (SELECT max(month_start) FROM revenue_ledger)) >= 12
)
SELECT month_start, count(*) AS scored, sum(any_churn)::BIGINT AS churned, avg(any_churn) AS churn_rate,
       avg(score) AS mean_probability, auc
FROM outcomes JOIN ({rank_auc_sql("outcomes", "month_start")}) USING (month_start) GROUP BY ALL
"""
