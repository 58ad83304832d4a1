"""Business rules and default job parameters."""

from datetime import date

# Default reporting date. Jobs never read the system clock, so every run is reproducible.
AS_OF = date(2021, 8, 15)

DIVISION = "HCM"
# Outsourced services, which are not subscriptions and are excluded from the model.
EXCLUDED_FAMILIES = ("Domestic Bureau", "International Bureau")
# Churn events and feature matrix rows start here; earlier months only establish a holding's first revenue.
HISTORY_START = date(2018, 1, 1)
# Sentinel that the source systems use for unknown dates.
UNKNOWN_DATE = date(1900, 1, 1)

# A month is labelled as churn if a churn event follows within this lead time range. Months closer to
# the event are excluded, because by then it is too late to act.
LABEL_MIN_LEAD_MONTHS = 3
LABEL_MAX_LEAD_MONTHS = 12

# Earliest date for which the monthly refresh can be replayed.
FIRST_REFRESH = date(2018, 3, 15)
# First month on which the production model is retrained.
RETRAIN_START = date(2019, 9, 1)
# First month of the analysts' study, and the first and last months of its out-of-time test.
STUDY_START = date(2019, 4, 1)
OUT_OF_TIME_START = date(2020, 2, 1)
OUT_OF_TIME_END = date(2020, 6, 1)
OUT_OF_TIME = (OUT_OF_TIME_START, OUT_OF_TIME_END)

HOLDOUT_FRACTION = 0.2
# Class weight for churn rows: the cost of a false negative relative to a false positive.
CHURN_WEIGHT = 12
# Sample weight for churn rows when calibrating the production model.
CALIBRATION_CHURN_WEIGHT = 2

SIGNIFICANT_P_VALUE = 0.01
WEAK_P_VALUE = 0.4
HIGH_CORRELATION = 0.5
TOP_FEATURE_COUNT = 20
# Early stopping for feature search: the number of consecutive trees without a gain in validation AUC.
FEATURE_SEARCH_PATIENCE = 15
# Chi-squared critical value for one degree of freedom at the 1% significance level.
SCORE_TEST_CRITICAL_VALUE = 6.635
# L2 regularization for linear models: the weight of the sum of squared coefficients added to the mean loss.
LINEAR_PENALTY = 0.0005
# Minimum change in AUC that feature search treats as more than noise.
AUC_TOLERANCE = 0.005

# Ordinal encodings for company size bands and NPS classes.
ORDINAL_ENCODINGS = {
    "company_size": {
        "0-1 employees": 1,
        "2-10 employees": 2,
        "11-50 employees": 3,
        "51-200 employees": 4,
        "201-500 employees": 5,
        "501-1,000 employees": 6,
        "1,001-5,000 employees": 7,
        "5,001-10,000 employees": 8,
        "10,001+ employees": 9,
    },
    "nps_class": {"Detractor": 0, "Neutral": 1, "Promoter": 2},
}

# Fraction of values capped at each tail of the outlier-prone features.
WINSORIZE_FRACTIONS = {
    "l3m_tickets_green": 0.10,
    "first_delta_arr_pct": 0.05,
    "l12m_interactions_change": 0.05,
    "renewal_lag_months": 0.01,
    "l12m_delta_usage_pct": 0.005,
    "ltm_delta_upsell": 0.005,
    "monthly_delta_arr_pct": 0.005,
    "discount_pct": 0.005,
}

# Columns never used as features: IDs, columns that only reflect the length of the ledger history,
# and free text whose cardinality is too high to encode.
ID_COLUMNS = ("line_no", "product_group", "parent_id", "child_id", "month_start")
EXCLUDED_COLUMNS = ("months_since_first", "first_arr")
ENCODING_EXCLUDED_COLUMNS = (
    "account_manager",
    "industry",
    "employee_count",
    "turnover",
)
