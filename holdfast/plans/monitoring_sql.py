"""DuckDB reference query for drift in the live features."""

from holdfast.columns import LIVE_FEATURES
from holdfast.plans.ledger_sql import RETRAIN_FEATURE_MATRIX, SCORING_FEATURE_MATRIX

_UNNEST_FEATURES_EXPR = f"""
    unnest({list(LIVE_FEATURES)}) AS feature, unnest([{", ".join(LIVE_FEATURES)}]::DOUBLE[]) AS value"""

MONTHLY_FEATURE_DRIFT = f"""
WITH retraining AS ({RETRAIN_FEATURE_MATRIX}),
window_end AS (SELECT max(month_start) - INTERVAL 12 MONTH FROM retraining),
later AS (SELECT month_start, {_UNNEST_FEATURES_EXPR} FROM ({SCORING_FEATURE_MATRIX}) WHERE month_start > (FROM window_end)),
training AS (SELECT {_UNNEST_FEATURES_EXPR} FROM retraining WHERE month_start BETWEEN DATE '2019-09-01' AND (FROM window_end)),
sides AS (
    SELECT *, false AS trained FROM later
    UNION ALL SELECT *, true FROM (SELECT DISTINCT month_start FROM later), training
), shares AS (
    SELECT *,
           count(if(trained, value, NULL)) OVER below / nullif(count(if(trained, value, NULL)) OVER whole, 0)
           - count(if(trained, NULL, value)) OVER below / nullif(count(if(trained, NULL, value)) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY month_start, feature), below AS (PARTITION BY month_start, feature ORDER BY value)
)
SELECT month_start, feature,
       count(value) FILTER (trained) AS training_values,
       count(*) FILTER (trained AND value IS NULL) AS training_nulls,
       median(value) FILTER (trained) AS training_median,
       count(value) FILTER (NOT trained) AS month_values,
       count(*) FILTER (NOT trained AND value IS NULL) AS month_nulls,
       median(value) FILTER (NOT trained) AS month_median,
       max(abs(gap)) AS distribution_gap
FROM shares GROUP BY ALL
"""
