"""DuckDB reference queries for the publishing jobs."""

from holdfast.plans.ledger_sql import HOLDING_KEY

_HOLDING_KEY_COMPLETE = f"list_count([{HOLDING_KEY}]) = 4"

HOLDING_OVERVIEW = f"""
WITH revenue AS (
    SELECT {HOLDING_KEY}, month_start AS last_month, sum(arr) AS arr FROM revenue_ledger WHERE {_HOLDING_KEY_COMPLETE}
    GROUP BY {HOLDING_KEY}, month_start QUALIFY month_start = max(month_start) OVER (PARTITION BY {HOLDING_KEY})
), scores AS (
    SELECT {HOLDING_KEY}, month_start AS score_month, churn_probability FROM hcm_scores
    QUALIFY row_number() OVER (PARTITION BY {HOLDING_KEY} ORDER BY month_start DESC, scored_at DESC) = 1
), renewals AS (
    SELECT {HOLDING_KEY}, min(renewal_date) AS next_renewal FROM hcm_renewals
    WHERE renewal_date >= DATE '2021-08-15' GROUP BY ALL
)
SELECT *, ['holdings', 'ledger', 'renewals', 'scores'] AS listed_tables
FROM revenue LEFT JOIN scores USING ({HOLDING_KEY}) LEFT JOIN renewals USING ({HOLDING_KEY})
"""

CHECKED_PUBLISH_RESULTS = f"""
WITH clean AS (
    FROM feature_export WHERE {_HOLDING_KEY_COMPLETE} AND month_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {HOLDING_KEY}, month_start ORDER BY line_no) = 1
), offered AS (
    SELECT 1 AS offer_no, * FROM clean WHERE month_start < (SELECT max(month_start) FROM feature_export)
    UNION ALL SELECT 2, * FROM feature_export UNION ALL SELECT 3, * FROM clean
), counted AS (
    SELECT offer_no, count(line_no) AS row_count, count(*) FILTER (any_churn = 1) AS churn_rows,
           count(line_no) FILTER (NOT {_HOLDING_KEY_COMPLETE} OR month_start IS NULL) AS null_key_rows,
           row_count - count(DISTINCT ({HOLDING_KEY}, month_start)) FILTER (line_no IS NOT NULL) AS surplus_rows,
           null_key_rows + surplus_rows = 0 AS published, max(month_start) AS newest
    FROM (VALUES (1), (2), (3)) AS offers(offer_no) LEFT JOIN offered USING (offer_no) GROUP BY offer_no
)
SELECT offer.* EXCLUDE newest, coalesce(live.row_count, 0) AS live_rows, live.newest AS live_month
FROM counted AS offer ASOF LEFT JOIN (FROM counted WHERE published) AS live ON offer.offer_no >= live.offer_no
"""
