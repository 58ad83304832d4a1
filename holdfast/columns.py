"""Column groups shared across jobs.

A parent is a customer group, a child is one of its accounts, and a holding is one product of one
account. arr is annual recurring revenue; lm means last month, ly twelve months ago, ltm and l12m the
last twelve months, l3m and l6m the last three and six.
"""

HOLDING_KEY = ("product_family", "product_group", "parent_id", "child_id")
HOLDING_MONTH_KEY = (*HOLDING_KEY, "month_start")
PARENT_MONTH_KEY = ("parent_id", "month_start")

TARGET_COLUMN = "any_churn"
LABEL_COLUMNS = (TARGET_COLUMN, "customer_churn", "product_churn")

# Revenue ledger columns: ARR amounts, deltas by cause, and 0/1 event flags.
AMOUNT_COLUMNS = ("arr", "arr_lm", "arr_ly", "arr_vs_lm", "arr_vs_ly")
DELTA_COLUMNS = (
    "monthly_delta_churn",
    "monthly_delta_downgrade",
    "monthly_delta_upsell",
    "monthly_delta_downsell",
    "monthly_delta_cross_sell",
    "ltm_delta_upsell",
    "ltm_delta_downsell",
    "ltm_delta_upsell_ma",
    "ltm_delta_downsell_ma",
)
LEDGER_FLAG_COLUMNS = (
    "monthly_flag_churn",
    "monthly_flag_downgrade",
    "monthly_flag_add",
    "ltm_flag_upsell",
    "ltm_flag_downsell",
)

# Candidate features in the feature export: numeric measures, 0/1 flags and categorical strings.
NUMERIC_FEATURES = (
    "first_arr",
    "arr",
    "arr_ly",
    "arr_vs_ly",
    "child_arr",
    "product_count",
    "first_delta_arr_pct",
    "monthly_delta_arr_pct",
    "ltm_delta_arr_pct",
    "ltm_upsell_downsell_pct",
    "monthly_delta_upsell",
    "ltm_delta_upsell",
    "monthly_delta_churn",
    "l24m_nps_change",
    "licences",
    "l3m_tickets",
    "l12m_tickets",
    "l3m_tickets_green",
    "l3m_ticket_increase",
    "l12m_ticket_increase_pct",
    "l12m_days_open",
    "l12m_sla_violations",
    "l12m_credit_notes",
    "l12m_interactions",
    "l6m_interactions_change",
    "l3m_delta_usage_pct",
    "l12m_delta_usage_pct",
    "discount_pct",
    "renewal_lag_months",
    "l12m_avg_nps",
    "l12m_interactions_change",
)
FLAG_FEATURES = (
    "monthly_flag_churn",
    "monthly_flag_upsell",
    "monthly_flag_decrease",
    "ltm_flag_upsell",
    "ltm_flag_downsell",
    "ltm_flag_decrease",
    "l12m_flag_nps_drop",
    "l12m_flag_escalation",
)
CATEGORICAL_FEATURES = (
    "company_size",
    "contract_type",
    "nps_class",
    "product_family",
    "sector",
)

# Features used by the production model.
LIVE_FEATURES = (
    "first_delta_arr_pct",
    "monthly_delta_arr_pct",
    "l12m_credit_notes",
    "ltm_flag_downsell",
    "ltm_delta_upsell",
    "l12m_interactions_change",
    "l12m_delta_usage_pct",
    "renewal_lag_months",
    "discount_pct",
    "l3m_tickets_green",
    "l3m_ticket_increase",
    "l12m_flag_escalation",
    "l12m_avg_nps",
)

# Features selected in the analysts' study.
STUDY_FEATURES = (
    "ltm_upsell_downsell_pct",
    "product_count",
    "arr_vs_ly",
    "monthly_delta_upsell",
    "l12m_ticket_increase_pct",
    "l12m_days_open",
    "l6m_interactions_change",
    "discount_pct",
)
