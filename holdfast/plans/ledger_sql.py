"""DuckDB reference queries for the ledger jobs."""

from holdfast.columns import AMOUNT_COLUMNS, DELTA_COLUMNS, LEDGER_FLAG_COLUMNS

HOLDING_KEY = "product_family, product_group, parent_id, child_id"
HOLDING_KEY_NOT_NULL = """product_family IS NOT NULL AND product_group IS NOT NULL
    AND parent_id IS NOT NULL AND child_id IS NOT NULL"""
SUBSCRIPTION_FILTER = (
    "product_family NOT IN ('Domestic Bureau', 'International Bureau')"
)

LEDGER_EXTRACT = f"""
SELECT product_family, product_group, parent_id AS parent_customer_id, child_id, month_start,
       round(arr) AS arr, round(arr_lm) + 0 AS arr_lm, round(arr_ly) + 0 AS arr_12mo_ago,
       round(arr_vs_lm) + 0 AS arr_vs_lm, round(arr_vs_ly) + 0 AS arr_vs_12mo_ago, ltm_delta_upsell
FROM revenue_ledger
WHERE month_start < DATE '2021-07-01' AND product_division = 'HCM' AND {SUBSCRIPTION_FILTER} AND round(arr) <> 0
"""


def _first_churn_sql(condition: str) -> str:
    return f"""
SELECT {HOLDING_KEY},
       min(month_start) FILTER (monthly_flag_churn = 1) AS first_customer_churn,
       min(month_start) FILTER (monthly_flag_downgrade = 1) AS first_product_churn,
       min(month_start) AS first_any_churn
FROM revenue_ledger
WHERE {condition} AND month_start >= DATE '2018-01-01' AND product_last_month < DATE '2021-08-01'
  AND (monthly_flag_churn = 1 OR monthly_flag_downgrade = 1)
GROUP BY ALL
"""


def _label_months_sql(condition: str) -> str:
    return f"""
WITH events AS (
    UNPIVOT ({_first_churn_sql(condition)})
    ON first_customer_churn, first_product_churn, first_any_churn INTO NAME event VALUE event_month
), spread AS (SELECT *, unnest(range(13))::INT AS back FROM events)
SELECT {HOLDING_KEY}, (event_month - to_months(back))::DATE AS month_start,
       max(event = 'first_any_churn' AND back >= 3)::INT AS any_churn,
       max(event = 'first_customer_churn' AND back >= 3)::INT AS customer_churn,
       max(event = 'first_product_churn' AND back >= 3)::INT AS product_churn,
       max(back < 3) AS excluded
FROM spread GROUP BY ALL
"""


FIRST_CHURN_MONTHS = _first_churn_sql(HOLDING_KEY_NOT_NULL)

CHURN_LABEL_MONTHS = _label_months_sql(HOLDING_KEY_NOT_NULL)

_LABEL_EXPRS = """coalesce(any_churn, 0) AS any_churn, coalesce(customer_churn, 0) AS customer_churn,
       coalesce(product_churn, 0) AS product_churn"""

LABELLED_LEDGER = f"""
WITH months AS (
    SELECT {HOLDING_KEY}, month_start, sum(round(arr)) AS arr FROM revenue_ledger
    WHERE {HOLDING_KEY_NOT_NULL} AND month_start >= DATE '2018-01-01' AND month_start < DATE '2021-07-01'
      AND round(arr) <> 0
    GROUP BY ALL
)
SELECT {HOLDING_KEY}, month_start, arr, {_LABEL_EXPRS}
FROM months LEFT JOIN ({CHURN_LABEL_MONTHS}) USING ({HOLDING_KEY}, month_start)
WHERE excluded IS NOT TRUE
"""

LEDGER_MONTHLY_ROLLUP = f"""
SELECT {HOLDING_KEY}, month_start,
       {", ".join(f"sum({name}) AS {name}" for name in AMOUNT_COLUMNS + DELTA_COLUMNS)},
       {", ".join(f"max({name}) AS {name}" for name in LEDGER_FLAG_COLUMNS)},
       max(product_lifetime) AS product_lifetime, max(customer_churn_month) AS customer_churn_month,
       min(product_join_month) AS product_join_month, count(*) AS source_rows
FROM revenue_ledger GROUP BY ALL
"""

ARR_CHANGE_RATIOS = f"""
SELECT {HOLDING_KEY}, month_start, source_system,
       coalesce(round(arr_ly) > round(arr), false)::INT AS ltm_flag_decrease,
       coalesce(round(arr_lm) > round(arr), false)::INT AS monthly_flag_decrease,
       coalesce(round(arr_vs_lm) / nullif(round(arr_lm), 0), 0) + 0 AS monthly_delta_arr_pct,
       coalesce(round(arr_vs_ly) / year_ago, 0) + 0 AS ltm_delta_arr_pct,
       coalesce((ltm_delta_upsell + ltm_delta_downsell) / year_ago, 0) + 0 AS ltm_upsell_downsell_pct,
       coalesce((ltm_delta_upsell_ma + ltm_delta_downsell_ma) / year_ago, 0) + 0 AS ltm_upsell_downsell_ma_pct,
       ltm_delta_upsell / year_ago + 0 AS ltm_upsell_pct,
       ltm_delta_downsell / year_ago + 0 AS ltm_downsell_pct
FROM (SELECT *, nullif(round(arr_ly), 0) AS year_ago FROM revenue_ledger)
"""

_REVENUE_MONTHS = f"""
SELECT {HOLDING_KEY}, month_start, sum(round(arr)) AS arr FROM revenue_ledger WHERE round(arr) <> 0 GROUP BY ALL
"""

GROWTH_SINCE_FIRST_MONTH = f"""
WITH months AS ({_REVENUE_MONTHS}),
firsts AS (
    SELECT {HOLDING_KEY}, arg_min(arr, month_start) AS first_arr, min(month_start) AS first_month
    FROM months GROUP BY ALL
)
SELECT {HOLDING_KEY}, month_start, arr, first_arr, first_month,
       date_diff('month', first_month, month_start)::INT AS months_since_first,
       months_since_first // 12 AS years_since_first,
       arr - first_arr AS first_delta_arr,
       coalesce(first_delta_arr / nullif(years_since_first, 0), 0) + 0 AS first_annual_delta_arr,
       coalesce(first_delta_arr / nullif(first_arr, 0), 0) + 0 AS first_delta_arr_pct,
       CASE WHEN first_arr = 0 OR years_since_first = 0 THEN 0
            WHEN arr / first_arr < 0 AND years_since_first > 1 THEN 0
            ELSE pow(arr / first_arr, 1 / years_since_first) - 1 END AS first_cagr
FROM months JOIN firsts USING ({HOLDING_KEY})
WHERE month_start >= DATE '2018-01-01'
"""

CHILD_MONTH_TOTALS = f"""
SELECT *, sum(arr) OVER account AS child_arr, count(product_group) OVER account AS product_count
FROM ({_REVENUE_MONTHS}) WINDOW account AS (PARTITION BY child_id, month_start)
"""


def first_loaded_profile_sql(condition: str = "true") -> str:
    """Return SQL that deduplicates customer profiles, keeping the earliest load per parent and month."""
    return f"""
SELECT *, l12m_interactions - prev_l12m_interactions AS l12m_interactions_change
FROM customer_profile WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY parent_id, month_start ORDER BY load_id) = 1
"""


ATTACH_CUSTOMER_PROFILE = f"""
SELECT {HOLDING_KEY}, month_start, source_system, arr, load_id, account_manager, company_size,
       l12m_credit_notes, discount_pct, l12m_interactions_change, l12m_flag_escalation
FROM revenue_ledger LEFT JOIN ({first_loaded_profile_sql()}) USING (parent_id, month_start)
"""


def _feature_matrix_sql(revenue_condition: str) -> str:
    return f"""
WITH months AS (
    SELECT {HOLDING_KEY}, month_start, sum(round(arr)) AS arr, sum(round(arr_lm)) AS arr_lm,
           sum(round(arr_vs_lm)) AS arr_vs_lm, sum(ltm_delta_upsell) AS ltm_delta_upsell,
           max(ltm_flag_downsell) AS ltm_flag_downsell
    FROM revenue_ledger WHERE {revenue_condition} AND {HOLDING_KEY_NOT_NULL} AND {SUBSCRIPTION_FILTER} AND round(arr) <> 0
    GROUP BY ALL
), firsts AS (SELECT {HOLDING_KEY}, arg_min(arr, month_start) AS first_arr FROM months GROUP BY ALL)
SELECT {HOLDING_KEY}, month_start, {_LABEL_EXPRS}, ltm_flag_downsell, arr, ltm_delta_upsell, first_arr,
       coalesce((arr - first_arr) / nullif(first_arr, 0), 0) + 0 AS first_delta_arr_pct,
       coalesce(arr_vs_lm / nullif(arr_lm, 0), 0) + 0 AS monthly_delta_arr_pct,
       sum(arr) OVER account AS child_arr, count(*) OVER account AS product_count,
       l12m_credit_notes, l12m_interactions_change, l12m_delta_usage_pct, renewal_lag_months, discount_pct,
       l3m_tickets_green, l3m_ticket_increase, l12m_avg_nps, l12m_flag_escalation
FROM months JOIN firsts USING ({HOLDING_KEY})
LEFT JOIN ({_label_months_sql("product_division = 'HCM'")}) USING ({HOLDING_KEY}, month_start)
LEFT JOIN ({first_loaded_profile_sql("parent_division = 'HCM'")}) USING (parent_id, month_start)
WHERE excluded IS NOT TRUE AND month_start >= DATE '2018-01-01'
WINDOW account AS (PARTITION BY child_id, month_start)
"""


RETRAIN_FEATURE_MATRIX = _feature_matrix_sql(
    "product_division = 'HCM' AND month_start < DATE '2021-07-01'"
)

SCORING_FEATURE_MATRIX = _feature_matrix_sql(
    "division_group = 'HCM' AND month_start <= DATE '2021-07-01'"
)
