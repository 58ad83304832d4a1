"""DuckDB reference queries for the reporting jobs."""

from holdfast.plans.evaluation_sql import LATEST_SCORES
from holdfast.plans.ledger_sql import HOLDING_KEY, first_loaded_profile_sql
from holdfast.plans.reporting import CONSOLIDATED_COLUMNS

CHURN_CROSS_CUTS = """
WITH segments AS (
    SELECT arr_limit, unnest(['=1', '<5', '<10', '<15', '<20', '<100', 'all']) AS interactions_band
    FROM (SELECT unnest([5000, 10000, 15000, 20000, 25000, 1000000]) AS arr_limit)
), lines AS (
    SELECT *, if(child_arr < 25000, 5000 * (floor(child_arr / 5000)::INT + 1), 1000000) AS arr_limit,
           unnest(['all', if(l12m_interactions = 1, '=1',
               '<' || [bound FOR bound IN [5, 10, 15, 20, 100] IF l12m_interactions < bound][1])]) AS interactions_band
    FROM feature_export WHERE child_arr >= 0 AND child_arr < 1000000
)
SELECT arr_limit, interactions_band, count(line_no) AS row_count, count(DISTINCT parent_id) AS customers,
       max(child_arr) AS max_arr, avg(any_churn) AS churn_rate
FROM segments LEFT JOIN lines USING (arr_limit, interactions_band) GROUP BY ALL
"""

RENEWALS_AT_RISK = f"""
WITH scores AS (
    FROM hcm_scores WHERE churn_probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {HOLDING_KEY} ORDER BY month_start DESC, scored_at DESC) = 1
), contacts AS (
    SELECT parent_id, count(DISTINCT contact_id) AS contact_count,
           first(contact_id ORDER BY is_primary IS NOT TRUE, contact_id) AS contact_id
    FROM hcm_contacts GROUP BY parent_id
)
SELECT renewal_id, parent_id, renewal_date, renewal_value, month_start AS score_month, churn_probability,
       renewal_value * churn_probability AS value_at_risk, coalesce(contact_count, 0) AS contact_count, contact_id
FROM (SELECT DISTINCT * FROM hcm_renewals WHERE renewal_date >= DATE '2021-08-15')
LEFT JOIN scores USING ({HOLDING_KEY}) LEFT JOIN contacts USING (parent_id)
"""

REVENUE_AT_RISK_BY_MANAGER = f"""
SELECT month_start, coalesce(account_manager, 'Unassigned') AS account_manager, count(*) AS holdings,
       count(DISTINCT parent_id) AS customers, sum(arr) AS arr, sum(arr * churn_probability) AS arr_at_risk,
       avg(churn_probability) AS mean_probability
FROM {LATEST_SCORES} LEFT JOIN ({first_loaded_profile_sql()}) USING (parent_id, month_start)
WHERE arr IS NOT NULL AND churn_probability IS NOT NULL GROUP BY 1, 2
"""

CONSOLIDATED_RESULTS = f"""
SELECT {", ".join(CONSOLIDATED_COLUMNS)} FROM (
    SELECT 'scores' AS result, 'HCM' AS division, * FROM hcm_scores
    UNION ALL BY NAME SELECT 'scores' AS result, 'Accountancy' AS division, * FROM accountancy_scores
    UNION ALL BY NAME SELECT 'renewals' AS result, 'HCM' AS division, * FROM hcm_renewals
    UNION ALL BY NAME SELECT 'renewals' AS result, 'Accountancy' AS division, * FROM accountancy_renewals
    UNION ALL BY NAME SELECT 'contacts' AS result, 'HCM' AS division, * FROM hcm_contacts
    UNION ALL BY NAME SELECT 'contacts' AS result, 'Accountancy' AS division, * FROM accountancy_contacts
)
"""
